"""Named jobs: functions of ``(spark, data_dir)`` that read the input tables
of a data folder, run operators over them and return the result DataFrame.

Jobs that write (archives, session partitions, exports, catalog tables) put
their output in a fresh folder below the session's shared checkpoint folder
unless given a target.
"""
