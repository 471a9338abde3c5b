"""Run one corpus job and store its report: ``python -m holdfast.llm JOB DATA_DIR RESULT_DIR``."""

import argparse

from pyspark.sql import SparkSession

from holdfast.llm import jobs
from holdfast.runtime import SESSION_SETTINGS

parser = argparse.ArgumentParser(
    prog="python -m holdfast.llm", description=jobs.__doc__
)
parser.add_argument("job", choices=jobs.__all__)
parser.add_argument("data_dir", help="the folder of the corpus tables")
parser.add_argument("result_dir", help="a new Parquet folder for the report")
options = parser.parse_args()

spark = (
    SparkSession.builder.appName("holdfast").config(map=SESSION_SETTINGS).getOrCreate()
)
getattr(jobs, options.job)(spark, options.data_dir).write.parquet(options.result_dir)
