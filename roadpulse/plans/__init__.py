"""Jobs of ``(spark, tables_dir)``: read a data folder's tables and run operators.

Each job returns a lazy DataFrame; nothing is collected to the driver.
"""
