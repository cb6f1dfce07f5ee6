"""The key filter lets all of a table's keys through, and few others whatever their form."""

import numpy as np
from pyspark.sql import functions as F

from equilake.llm.filters import key_filter, xxhash64


def test_hash_equals_that_of_the_table(spark):
    keys = np.array([0, 1, -1, 7 << 40, -(1 << 63), (1 << 63) - 1], np.int64)
    rows = spark.createDataFrame([(int(k),) for k in keys], "key long").select(F.xxhash64("key")).collect()
    with np.errstate(over="ignore"):
        assert xxhash64(keys.view(np.uint64)).view(np.int64).tolist() == [r[0] for r in rows]


def test_equal_row_numbers_of_other_files_do_not_pass(spark):
    # Row numbers as they come from many files: the file in the high bits, the row in the low ones.
    wanted = [(file << 40) + row for file in range(40) for row in range(file, 250, 40)]
    passes = key_filter(spark.createDataFrame([(k,) for k in wanted], "key long"), F.col("key"))
    every = np.array([(file << 40) + row for file in range(40) for row in range(250)], np.uint64)
    let = set(every[passes(every)].tolist())
    assert set(wanted) <= let and len(let) < len(wanted) + 10
