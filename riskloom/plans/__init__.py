"""The lender's batch jobs, composed from the operators.

Each job takes ``(spark, folder)``, reads its input tables from that folder and returns a
DataFrame. Jobs that write data also accept an ``output`` folder, which defaults to a new folder
under ``spark.checkpoint.dir``. A ``.sql`` file of the same name gives the equivalent SQL query.
"""
