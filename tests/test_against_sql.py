"""Each query with a statable result equals its DuckDB reference SQL, on the regular tables
and on the odd ones (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from strand.plans import cells, feeds, streams
from tests.conftest import duck, normalized

CASES = {
    "table_catalog": (cells.table_catalog, cells.TABLE_CATALOG_SQL),
    "cells_upsert": (cells.cells_upsert, cells.CELLS_UPSERT_SQL),
    "cells_put_rejects": (cells.cells_put_rejects, cells.CELLS_PUT_REJECTS_SQL),
    "cells_put": (cells.cells_put, cells.CELLS_PUT_SQL),
    "cells_get": (cells.cells_get, cells.CELLS_GET_SQL),
    "cells_get_columns": (cells.cells_get_columns, cells.CELLS_GET_COLUMNS_SQL),
    "cells_scan_keys": (cells.cells_scan_keys, cells.CELLS_SCAN_KEYS_SQL),
    "cells_range_scan": (cells.cells_range_scan, cells.CELLS_RANGE_SCAN_SQL),
    "cells_project": (cells.cells_project, cells.CELLS_PROJECT_SQL),
    "cells_project_family": (cells.cells_project_family, cells.CELLS_PROJECT_FAMILY_SQL),
    "cells_filter": (cells.cells_filter, cells.CELLS_FILTER_SQL),
    "cells_filter_all": (cells.cells_filter_all, cells.CELLS_FILTER_ALL_SQL),
    "cells_filter_take": (cells.cells_filter_take, cells.CELLS_FILTER_TAKE_SQL),
    "pageview_grouped_sum": (cells.pageview_grouped_sum, cells.PAGEVIEW_GROUPED_SUM_SQL),
    "cells_range_grouped_sum": (cells.cells_range_grouped_sum, cells.CELLS_RANGE_GROUPED_SUM_SQL),
    "cells_row_count": (cells.cells_row_count, cells.CELLS_ROW_COUNT_SQL),
    "cells_family_row_count": (cells.cells_family_row_count, cells.CELLS_FAMILY_ROW_COUNT_SQL),
    "cells_delete": (cells.cells_delete, cells.CELLS_DELETE_SQL),
    "cells_live_row_count": (cells.cells_live_row_count, cells.CELLS_LIVE_ROW_COUNT_SQL),
    "cells_changes": (cells.cells_changes, cells.CELLS_CHANGES_SQL),
    "table_lifecycle": (cells.table_lifecycle, cells.TABLE_LIFECYCLE_SQL),
    "cells_rows_flatten": (cells.cells_rows_flatten, cells.CELLS_ROWS_FLATTEN_SQL),
    "topic_offsets": (feeds.topic_offsets, feeds.TOPIC_OFFSETS_SQL),
    "topic_subscribe": (feeds.topic_subscribe, feeds.TOPIC_SUBSCRIBE_SQL),
    "topic_start_at_time": (feeds.topic_start_at_time, feeds.TOPIC_START_AT_TIME_SQL),
    "consumer_group_positions": (feeds.consumer_group_positions, feeds.CONSUMER_GROUP_POSITIONS_SQL),
    "consumer_group_lag": (feeds.consumer_group_lag, feeds.CONSUMER_GROUP_LAG_SQL),
    "log_ingest_audit": (feeds.log_ingest_audit, feeds.LOG_INGEST_AUDIT_SQL),
    "topic_publish": (feeds.topic_publish, feeds.TOPIC_PUBLISH_SQL),
    "topic_publish_stream": (streams.topic_publish_stream, streams.TOPIC_PUBLISH_STREAM_SQL),
    "stream_latest_reports": (streams.stream_latest_reports, streams.STREAM_LATEST_REPORTS_SQL),
    "feed_merge_schema": (feeds.feed_merge_schema, feeds.FEED_MERGE_SCHEMA_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, tables, name):
    data_dir = f"{data_root}/{tables}"
    fn, sql = CASES[name]
    got = fn(spark, data_dir)
    rel = duck(data_dir).sql(sql)
    assert got.columns == rel.columns
    assert normalized(got.collect()) == normalized(rel.fetchall())
