"""End-to-end jobs of the form ``job(spark, data_dir) -> DataFrame``, with reference SQL beside them."""
