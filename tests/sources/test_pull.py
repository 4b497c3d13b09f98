from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq

from starloom.sources.base import Increment
from starloom.sources.schemas import CATEGORIES
from tests.support.frames import day, collect_sorted_rows
from tests.support.shops import deliver


def test_pull_stages_files_with_zstd_compression(source, landing):
    rows = [(i, "Home", day(i)) for i in range(10)]
    deliver(landing, CATEGORIES, rows)
    pulled_df = source.pull(Increment(CATEGORIES, "category_id", "updated_at"))
    footers = (
        pq.read_metadata(unquote(urlparse(uri).path)) for uri in pulled_df.inputFiles()
    )
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}
    assert collect_sorted_rows(pulled_df) == rows
