"""Jobs: each function takes a session and the folder holding the input tables.

Every job reads the stored tables, runs as Spark DataFrame plans, and returns
its result as a DataFrame. Jobs that publish (CSV folders, tables) write under
the session's shared checkpoint folder unless given an output folder, and
return the published table read back, so the caller's action does not rerun
the whole plan.
"""
