"""Generic DataFrame operators: profiling, cleaning, steps, aggregates, series, insights.

Operators take a DataFrame and column names and return a lazy DataFrame;
they know nothing about a particular sheet layout.  The jobs in
``sheetlens.plans`` bind them to the order, staff and price tables.
"""
