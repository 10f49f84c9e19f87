"""Jobs over the raw sheet tables, each a function of (spark, tables_dir).

Each module binds the generic operators to one family of reports and keeps,
next to each job, a SQL statement that computes the same result over the raw
tables; the tests compare the two.
"""
