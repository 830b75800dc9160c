"""Application log operators over parsed lines
(``file_name, line_no, ts, event_type, raw, fields``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import epoch_window_start, local_date
from eventide.operators.asof import latest_at
from eventide.operators.scan import running_by_key, running_min
from eventide.operators.windows import with_window

# Field names of the typed layouts, from position 2 onwards.
ALIVE_FIELDS = [
    "tag1", "tag2", "tag3", "tag4", "unique_id", "user_id", "server_id",
    "role_id", "role_name", "role_level", "ip",
]
VISIT_FIELDS = [
    "tag1", "tag2", "device_id", "visit_type", "visit_data", "oaid",
    "android_id", "client_ip", "ip",
]
CLICK_FIELDS = ["tag1", "tag2", "cookie_id", "url", "ref", "ua", "ip"]

LAYOUTS = {"alive": ALIVE_FIELDS, "visit": VISIT_FIELDS, "click": CLICK_FIELDS}

# The wide layout: up to 22 fields, f2..f21 after time and type.
WIDE_MIN_FIELDS, WIDE_MAX_FIELDS = 7, 22


def typed_events(parsed: DataFrame, event_type: str, names: list[str] | None = None) -> DataFrame:
    """Lines of exactly ``event_type`` with fields 2.. named; missing fields are null."""
    names = names or LAYOUTS[event_type]
    return parsed.where(F.col("event_type") == event_type).select(
        "file_name",
        "line_no",
        "ts",
        *[F.get("fields", i + 2).alias(n) for i, n in enumerate(names)],
    )


def widen_events(parsed: DataFrame) -> DataFrame:
    """Lines of 7 to 22 fields as one 22-column row, f2..f21 null beyond the width."""
    n = F.size("fields")
    return parsed.where((n >= WIDE_MIN_FIELDS) & (n <= WIDE_MAX_FIELDS)).select(
        "file_name",
        "line_no",
        "ts",
        "event_type",
        *[F.get("fields", i).alias(f"f{i}") for i in range(2, WIDE_MAX_FIELDS)],
    )


def words(parsed: DataFrame, event_type: str = "chat", text_field: int = 7) -> DataFrame:
    """One row per space-separated word of a text field; empty pieces dropped,
    ``position`` counts the kept words from 1."""
    pieces = F.filter(F.split(F.get("fields", text_field), " ", -1), lambda p: p != "")
    return parsed.where(
        (F.col("event_type") == event_type) & (F.size("fields") > text_field)
    ).select("file_name", "line_no", F.posexplode(pieces).alias("_pos", "word")).select(
        "file_name", "line_no", (F.col("_pos") + 1).alias("position"), "word"
    )


def running_latest(parsed: DataFrame, line_bucket: int = 1 << 20) -> DataFrame:
    """Per event type, for each line in arrival order (file name, line number),
    the line with the latest event time so far; the earlier line wins ties.

    The running arg-max is a running minimum of ``(-time, file, line)``;
    slices are (file, line-number range), so a dominant type is not one task.
    """
    timed = parsed.where(F.col("ts").isNotNull()).select("file_name", "line_no", "event_type", "ts")
    best = F.struct((-F.unix_micros("ts")).alias("neg_us"), "file_name", "line_no", "ts")
    out = running_by_key(
        timed,
        ["event_type"],
        ["file_name", "line_no"],
        [running_min("_best", best)],
        [F.col("file_name"), F.floor(F.col("line_no") / line_bucket)],
    )
    return out.select(
        "file_name",
        "line_no",
        "event_type",
        F.col("_best.file_name").alias("latest_file"),
        F.col("_best.line_no").alias("latest_line_no"),
        F.col("_best.ts").alias("latest_ts"),
    )


def window_earliest(parsed: DataFrame, event_type: str = "pay", size: str = "5s") -> DataFrame:
    """For one type, the line with the smallest time per window; ties go to the
    earlier line by file name, then line number."""
    rows = parsed.where((F.col("event_type") == event_type) & F.col("ts").isNotNull())
    return (
        with_window(rows, size)
        .groupBy("window_start", "window_end")
        .agg(F.min(F.struct("ts", "file_name", "line_no")).alias("_e"))
        .select("window_start", "window_end", "_e.file_name", "_e.line_no", "_e.ts")
    )


def alive_per_server(parsed: DataFrame, size: str = "1min", server_field: int = 8) -> DataFrame:
    """Heartbeat lines per server and window."""
    rows = parsed.where(
        (F.col("event_type") == "alive") & F.col("ts").isNotNull() & (F.size("fields") > server_field)
    ).withColumn("server_id", F.get("fields", server_field))
    return (
        with_window(rows, size)
        .groupBy("server_id", "window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("alive_lines"))
    )


def events_after(parsed: DataFrame, limit_ms: int = 0) -> DataFrame:
    """Events whose time in epoch milliseconds exceeds ``limit_ms``."""
    return parsed.where(F.unix_millis("ts") > F.lit(limit_ms)).select("file_name", "line_no", "ts", "event_type")


def describe_events(parsed: DataFrame) -> DataFrame:
    """One label per timed event: its epoch milliseconds and its type."""
    label = F.format_string("event time: %d, event type: %s", F.unix_millis("ts"), F.col("event_type"))
    return parsed.where(F.col("ts").isNotNull() & (F.size("fields") >= 2)).select(
        "file_name", "line_no", label.alias("label")
    )


def daily_players(parsed: DataFrame, user_field: int = 7, server_field: int = 8, utc_offset: str = "-8h") -> DataFrame:
    """Per game server and local day, from heartbeats: active players, players that no
    server has seen on an earlier day, and the hour with most players (the earliest
    on ties). Repeated lines change nothing.

    Lines are first reduced to one row per player, server and hour.
    """
    user, server = F.get("fields", user_field), F.get("fields", server_field)
    beats = parsed.where((F.col("event_type") == "alive") & F.col("ts").isNotNull() & (user != "") & (server != ""))
    hours = beats.select(user.alias("user_id"), server.alias("server_id"), epoch_window_start(F.col("ts"), "1h").alias("hour")).distinct()
    hours = hours.withColumn("day", epoch_window_start(F.col("hour"), "1d", utc_offset))
    hours = hours.withColumn("_new", F.col("day") == F.min("day").over(Window.partitionBy("user_id")))
    players = hours.groupBy("server_id", "day", "user_id").agg(F.bool_or("_new").alias("_new"))
    players = players.groupBy("server_id", "day").agg(F.count(F.lit(1)).alias("active_players"), F.count_if("_new").alias("new_players"))
    peaks = hours.groupBy("server_id", "day", "hour").agg(F.count(F.lit(1)).alias("_players"))
    peaks = peaks.groupBy("server_id", "day").agg(F.min(F.struct((-F.col("_players")).alias("n"), "hour")).alias("_peak"))
    return players.join(peaks, ["server_id", "day"]).select(
        "server_id",
        local_date(F.col("day")).alias("day"),
        "active_players",
        "new_players",
        (-F.col("_peak.n")).alias("peak_players"),
        F.col("_peak.hour").alias("peak_hour"),
    )


def player_sources(parsed: DataFrame) -> DataFrame:
    """For each player the first heartbeat, and the last click from the same address at or
    before it; its columns are null if there is none. Repeated lines change nothing.

    Clicks are looked up once per address and time, however many players share them.
    """
    field = lambda i, name: F.get("fields", i).alias(name)
    timed = parsed.where(F.col("ts").isNotNull())
    beats = timed.where((F.col("event_type") == "alive") & (F.get("fields", 7) != "") & (F.get("fields", 12) != ""))
    first = F.min(F.struct("ts", "file_name", "line_no", field(8, "server_id"), field(12, "ip"))).alias("_first")
    players = beats.groupBy(field(7, "user_id")).agg(first).select("user_id", "_first.ts", "_first.server_id", "_first.ip")

    clicks = timed.where((F.col("event_type") == "click") & (F.get("fields", 8) != ""))
    click = F.struct("file_name", "line_no", F.col("ts").alias("clicked_at"), field(2, "channel"), field(4, "cookie_id"), field(5, "url"))
    clicks = clicks.select(field(8, "ip"), "ts", click.alias("_click")).groupBy("ip", "ts").agg(F.max("_click").alias("_click"))
    found = latest_at(players.select("ip", "ts").distinct(), clicks, "ip", "_click")
    return players.join(found, ["ip", "ts"]).select(
        "user_id", F.col("ts").alias("first_seen"), "server_id", "ip", *[f"_click.{c}" for c in ("clicked_at", "channel", "cookie_id", "url")]
    )
