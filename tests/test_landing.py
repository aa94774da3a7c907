"""Reading landed files from a folder, and merge jobs whose rows land in any order. All rows are made up for the tests."""

import uuid
from datetime import datetime, timedelta

from gridcheck.functions import decimal_comma_number, wall_clock_timestamp
from gridcheck.functions.parsing import timestamp_shape
from gridcheck.session import shared_dir, use_wall_clock

READING = "seq long, node string, ts timestamp_ntz, kwh double, received_at timestamp_ntz"
RESPONSE = "response_id long, area int, fetched_at timestamp_ntz, body string"
DAY = datetime(2020, 1, 1)
HEAD = "node;timestamp;kwh"


def _folder(spark):
    return f"{shared_dir(spark)}/{uuid.uuid4().hex}"


def test_layouts_fix_the_number_of_digits(spark):
    use_wall_clock(spark)
    assert timestamp_shape("d.M.yyyy[ H:mm]") == r"^\d{1,2}\.\d{1,2}\.\d{4}(?:\ \d{1,2}:\d{2})?\z"
    texts = ["2021-02-03T10:00", "2021-2-3T10:00", "2021-02-03 10:00", "2021-02-03T10:00\r", "2021-02-30T10:00", None]
    frame = spark.createDataFrame([(x,) for x in texts], "s string")
    got = [r[0] for r in frame.select(wall_clock_timestamp("s", ["yyyy-MM-dd'T'HH:mm"])).collect()]
    assert got == [datetime(2021, 2, 3, 10), None, None, None, None, None]


def test_numbers_end_with_their_digits(spark):
    frame = spark.createDataFrame([("1,5",), ("1,5\r",), ("1,5\n",)], "s string")
    assert [r[0] for r in frame.select(decimal_comma_number("s")).collect()] == [1.5, None, None]
