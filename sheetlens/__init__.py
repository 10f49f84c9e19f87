"""sheetlens: spreadsheet-style reporting jobs on Spark.

Profiles, cleans, reshapes and summarises raw business sheets (order and
staff rows, price lists, targets) as ordinary Spark DataFrames, so the same
code runs on a laptop sample and on a cluster holding the full history.
"""
