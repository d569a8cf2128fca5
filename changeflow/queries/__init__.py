"""Predefined jobs and reports over one data folder, each a function of ``(spark, data_dir)``.

These functions only select tables and settings; the logic is in the other packages. Jobs that
write output use a new folder under ``spark.checkpoint.dir`` and return rows read back from it.
Queries expressible in SQL have an equivalent in ``sql/<name>.sql``, and the tests compare the two.
"""
