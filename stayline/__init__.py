"""Membership retention and churn analytics on Spark.

Jobs live in ``stayline.plans`` (each a function of ``(spark, data_dir)``),
the operators they compose in ``stayline.operators``, typed sources and
table stores in ``stayline.sources`` and the streaming jobs in
``stayline.streaming``.
"""
