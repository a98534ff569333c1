"""A table is never overwritten from itself, however its path is written."""

import pytest

from salesmesh.sources.tables import TableError, overwrite_table, read_table


@pytest.mark.parametrize("written", ["{}", "file:{}", "file://{}", "{}/"])
@pytest.mark.parametrize("read", ["{}", "file:{}"])
def test_self_overwrite_is_refused(spark, tmp_path, written, read):
    path = str(tmp_path / "table")
    overwrite_table(spark.range(3), path)
    with pytest.raises(TableError):
        overwrite_table(read_table(spark, read.format(path)), written.format(path))
    overwrite_table(read_table(spark, path), f"{path}-copy")
    assert read_table(spark, f"{path}-copy").count() == 3
