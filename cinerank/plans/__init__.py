"""Jobs of ``(spark, data_dir)``: read the input tables and return one result.

Each job is lazy; it returns a DataFrame whose plan Catalyst optimises as a
whole, and the caller decides whether to collect, show or write it.
"""
