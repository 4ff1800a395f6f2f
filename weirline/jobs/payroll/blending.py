"""A blended salary per shop: each new salary is averaged with the previous result."""

from pyspark.sql import DataFrame, SparkSession

from weirline.datasets import EMPLOYEE_UPDATES
from weirline.functions.nulls import all_not_null
from weirline.operators.blending import blending
from weirline.operators.keyed_process import process_keyed

SALARY_BLENDING = blending("salary", label="employee_id")


def blend_salaries(updates: DataFrame) -> DataFrame:
    """Return each shop's blended salary (an exponential moving average) after every record."""
    blended = process_keyed(
        updates.filter(all_not_null("salary")), ["shop_id"], ["seq"], SALARY_BLENDING
    )
    return blended.select("seq", "shop_id", "first_employee_id", "blended")


def rolling_reduce_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the employee updates and return each shop's running blended salary."""
    return blend_salaries(EMPLOYEE_UPDATES.load(spark, data_dir))
