"""Language of texts by compression: the dictionary that shortens a text most.

Each language is known by a zstandard raw-content dictionary of its own example
text. A text is encoded whole with every dictionary; the smallest result names
the language, and the margin to the next says how sure that is. Each block of a
long text starts from the dictionary anew, or what the text itself has shown
would soon serve every language as well.
"""

from __future__ import annotations

import re
from functools import reduce

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bounds of the training sample: texts for each language, characters of each
#: text, and bytes of each dictionary.
SAMPLE_TEXTS = 400
SAMPLE_CHARS = 2_000
DICTIONARY_BYTES = 96 << 10
#: Bytes of a text encoded from one start, so that the margin doesn't shrink with length.
BLOCK_BYTES = 16 << 10
#: Share of its size that a text must save against the second-best dictionary.
#: Texts of fewer letters can't show a margin, and aren't held to it.
LEAST_MARGIN = 0.005
MARGIN_LETTERS = 200
UNKNOWN = "und"
_NO_LETTERS = re.compile(r"[\W\d_]+")


def _letters(text: str | None) -> str:
    """Lower-case words without digits and punctuation."""
    return _NO_LETTERS.sub(" ", (text or "").lower()).strip()


def learn_languages(labelled: DataFrame) -> dict[str, bytes]:
    """Dictionary content for each lang of ``labelled`` (text, lang), the most
    frequent lang first. Rows without text or lang teach nothing. About SAMPLE_TEXTS texts a language are drawn by
    hash, the same ones each time."""
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL AND text <> ''")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return {}
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    chosen = reduce(lambda a, b: a | b, ((F.col("lang") == lang) & (drawn < SAMPLE_TEXTS / n) for lang, n in counts.items()))
    sample = labelled.where(chosen).select("lang", F.substring("text", 1, SAMPLE_CHARS).alias("text"), F.xxhash64("text").alias("at"))
    texts: dict[str, list[str]] = {}
    for row in sample.orderBy("at", "lang").limit(2 * SAMPLE_TEXTS * len(counts)).collect():
        texts.setdefault(row["lang"], []).append(_letters(row["text"]))
    often_first = sorted(texts, key=lambda lang: (-counts[lang], lang))
    return {lang: "\n".join(dict.fromkeys(texts[lang])).encode()[-DICTIONARY_BYTES:] for lang in often_first}


def language_of(languages: dict[str, bytes]) -> Column:
    """A function of a text column to struct(lang, score, letters).

    score, 0 to 1, is the share of its encoded size that the text saves against
    the second-best dictionary. Null texts and texts without a letter are ``und``
    with score 0; of equal sizes the more frequent language wins.
    """

    def classify(texts: pa.Array) -> pa.Array:
        settings = zstandard.ZstdCompressionParameters(
            window_log=20, hash_log=17, chain_log=17, search_log=3, min_match=4, strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_dict_id=False
        )
        coders = []
        for content in languages.values():
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=settings)
            coders.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings))
        names = list(languages)
        out = []
        for text in texts:
            letters = _letters(text.as_py())
            if not coders or not any(map(str.isalpha, letters)):  # such as ½ or ② are no letters
                out.append({"lang": UNKNOWN, "score": 0.0, "letters": len(letters)})
                continue
            data = letters.encode()
            blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
            sizes = [sum(len(coder.compress(block)) for block in blocks) for coder in coders]
            at = sizes.index(min(sizes))
            second = min(sizes[:at] + sizes[at + 1 :], default=2 * sizes[at])
            out.append({"lang": names[at], "score": 1 - sizes[at] / second, "letters": len(letters)})
        return pa.array(out, pa.struct({"lang": pa.string(), "score": pa.float64(), "letters": pa.int64()}))

    return F.arrow_udf(classify, "lang string, score double, letters long").asNondeterministic()


def _accepted(found: Column) -> Column:
    return (found["lang"] != UNKNOWN) & ((found["score"] >= LEAST_MARGIN) | (found["letters"] < MARGIN_LETTERS))


def identified(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """``documents`` with lang_pred, score and accepted (the margin isn't narrow)
    for every row, learned from ``labelled``. Only the text decides. Columns that
    already have these names are replaced."""
    found = documents.drop("lang_pred", "score", "accepted").withColumn("__found", language_of(learn_languages(labelled))("text"))
    own = F.col("__found")
    return found.select("*", own["lang"].alias("lang_pred"), own["score"].alias("score"), _accepted(own).alias("accepted")).drop("__found")


def with_known_language(documents: DataFrame) -> DataFrame:
    """The documents (text, lang, any others) that clearly fit one of the languages
    that their own lang column teaches; a missing lang is filled in."""
    found = documents.withColumn("__found", language_of(learn_languages(documents.select("text", "lang")))("text"))
    found = found.where(_accepted(F.col("__found"))).withColumn("lang", F.coalesce("lang", "__found.lang"))
    return found.drop("__found")
