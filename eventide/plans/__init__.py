"""Ready-made jobs. Each takes ``(spark, data_dir)``, reads the stored tables
named ``<data_dir>/<table>.parquet`` and returns a DataFrame; jobs that produce
tables write them under a fresh folder of the session's checkpoint root (or a
given ``out_dir``) and return what they wrote.

market    ticks and sentiment
shoppers  shopper actions and pattern rules
feeds     the two keyed text feeds
applog    the application log
sales     shop orders and the live sales board
files     raw text files; these jobs take the files' path instead
"""
