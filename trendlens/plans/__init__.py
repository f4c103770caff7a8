"""Jobs and reports. Functions named after a table or report take DataFrames and
return one; functions that take ``(spark, tables_dir)`` read a folder of tables,
write what the job must write, and return the result."""
