import os

import pyarrow as pa
import pyarrow.parquet as pq

from brisa.plans import building
from brisa.sources.tables import read_table
from tests.oracle import assert_matches


def test_counts_equal_sql(spark, sf001):
    assert_matches(building.building_message_ingest(spark, sf001), sf001, building.BUILDING_MESSAGE_INGEST_SQL)
