"""Loading CSV exports: binding by header, NULL tokens, quoting and malformed files.

The files below are made up for the test.
"""

from __future__ import annotations

import pytest

from orderlake import schemas as S
from orderlake.sources import csv_export, files
from orderlake.sources.tables import LayerStore


def _write(path, text: str, bom: bool = False) -> str:
    path.write_bytes((b"\xef\xbb\xbf" if bom else b"") + text.encode("utf-8"))
    return str(path)


def _exports(tmp_path, **overrides) -> dict[str, str]:
    out = {}
    for t in S.TABLES:
        header = ",".join(reversed(S.RAW_COLUMNS[t]))
        out[t] = _write(tmp_path / f"{t}.csv", header + "\n")
    for t, text in overrides.items():
        out[t] = _write(tmp_path / f"{t}.csv", text)
    return out


def test_binds_by_header_and_maps_null_tokens(spark, tmp_path):
    sellers = 'seller_state,seller_id,seller_city,seller_zip_code_prefix\nNA,s1,"rio ""novo""",01310\nSP,s2,,N/A\n'
    exports = _exports(tmp_path, sellers=sellers)
    exports["sellers"] = _write(tmp_path / "sellers_bom.csv", sellers, bom=True)
    store = LayerStore(spark, files.scratch_dir(spark, "csv"))
    counts = {r.table_name: r.row_count for r in csv_export.ingest(spark, exports, store).collect()}
    assert counts == {t: (2 if t == "sellers" else 0) for t in S.TABLES}
    rows = sorted(tuple(r) for r in store.read(S.RAW, "sellers").collect())
    assert rows == [("s1", "01310", 'rio "novo"', None), ("s2", None, None, "SP")]


@pytest.mark.parametrize("body", ["a,b\n1\n", "a,b\n1,2,3\n"])
def test_rows_with_wrong_field_counts_fail(spark, tmp_path, body):
    header = ",".join(S.RAW_COLUMNS["category_translation"])
    bad = header + "\n" + ("x\n" if body.endswith("1\n") else "x,y,z\n")
    exports = _exports(tmp_path, category_translation=bad)
    store = LayerStore(spark, files.scratch_dir(spark, "csv-bad"))
    with pytest.raises(Exception):
        csv_export.ingest(spark, exports, store)
    assert store.current_version(S.RAW) is None


def test_zero_byte_and_missing_files_fail_before_writing(spark, tmp_path):
    store = LayerStore(spark, files.scratch_dir(spark, "csv-empty"))
    exports = _exports(tmp_path)
    exports["orders"] = _write(tmp_path / "empty.csv", "")
    with pytest.raises(csv_export.ExportError):
        csv_export.ingest(spark, exports, store)
    exports["orders"] = str(tmp_path / "absent.csv")
    with pytest.raises(FileNotFoundError):
        csv_export.ingest(spark, exports, store)
    assert not files.exists(spark, store.root)


def test_unknown_header_fails(spark, tmp_path):
    exports = _exports(tmp_path, sellers="seller_id,colour\ns1,red\n")
    with pytest.raises(Exception):
        csv_export.ingest(spark, exports, LayerStore(spark, files.scratch_dir(spark, "csv-unknown")))
