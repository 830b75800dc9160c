"""DataFrame -> DataFrame operators.

scan         bucketed running aggregates that survive hot keys
windows      tumbling, sliding and evicting window aggregates
running      arrival-ordered running results and count windows
joins        window join, interval join, co-group
asof         backward as-of enrichment
lateness     watermarks, late flags, window closing, allowed lateness, early firing
alerts       timer-driven state machines (rising-price alerts, drop-triggered panes)
behavior     shopper patterns, sessions, first purchase, hot items
sales        day-to-date category snapshots, totals and top-k
logs         typed layouts and analyses of the application log
partitioning salted key-class routing, rebalancing
"""
