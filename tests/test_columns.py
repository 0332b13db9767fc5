from pathlib import Path

import pytest

from tests.support.tables import assert_rows_equal, write_dataset
from tidemill.plans import specimens
from tidemill.workspace import get_shared_folder


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (specimens.table_scan, (5.1, 3.5, 1.4, 0.2, "setosa")),
        (specimens.add_column, (5.1, 3.5, 1.4, 0.2, "setosa", None)),
        (specimens.rename_column, (5.1, 3.5, 1.4, 0.2, "setosa")),
        (specimens.drop_column, (5.1, 3.5, 1.4, "setosa")),
    ],
)
def test_scans_and_schema_changes_write_no_files(spark, tmp_path, job, expected):
    for _ in range(2):
        write_dataset(tmp_path, "specimens", [(5.1, 3.5, 1.4, 0.2, "setosa")])
    shared_dir = Path(get_shared_folder(spark))
    paths_before = set(shared_dir.rglob("*"))
    assert_rows_equal(job(spark, str(tmp_path)), 2 * [expected])
    assert set(shared_dir.rglob("*")) <= paths_before
