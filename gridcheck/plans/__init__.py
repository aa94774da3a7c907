"""Jobs: each function takes a session and the folder holding the landed tables,
loads what it needs, composes the operators and returns the result DataFrame.

Jobs that must persist a table write it below the shared folder named by
``spark.checkpoint.dir`` and return the table as read back.
"""
