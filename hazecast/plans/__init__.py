"""Jobs and reports. Each takes a SparkSession and an input table directory and returns a DataFrame.

Jobs also take an `output_dir` for the tables and CSV reports they write. It can be the input directory, which
allows jobs to be chained. If omitted, output goes to a temporary directory that lasts for the application's lifetime.
"""
