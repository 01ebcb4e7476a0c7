"""Jobs: named, parameterised compositions of the operators over a folder of landed
tables. Each job is a function ``(spark, tables_dir, ...) -> DataFrame``."""
