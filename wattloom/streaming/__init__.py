"""Structured Streaming jobs.

Each function registers queries on a `StreamJob` and returns their output table:

    job = StreamJob(spark, "hdfs:///meters", RunMode(interval="1 minute"))
    averages = ingest_meter_stream(job, "hdfs:///topics/readings", "hdfs:///catalog")
    job.run()
"""
