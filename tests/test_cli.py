"""End-to-end CLI tests, from zip files to reports."""

import pytest

from rxgap.cli import main
from rxgap.schemas import STAGED_SCHEMAS
from rxgap.sources.unzip import UnreadableArchive
from tests.helpers import make_export_archive, collect_rows


def test_staged_files_load_and_truncated_archive_does_not_overwrite_tables(
    warehouse, tmp_path
):
    products_zip = make_export_archive(
        [{"product_ndc": " 0001-01", "packaging": [{"package_ndc": "0001-01-1"}]}]
    )
    (tmp_path / "products.zip").write_bytes(products_zip)
    (tmp_path / "shortages.zip").write_bytes(
        make_export_archive([{"package_ndc": "0001-01-1", "contact_info": "a,\nb"}])
    )
    root = warehouse.root.location
    staging_dir = f"{tmp_path}/staged"
    export_args = [
        "--products",
        f"{tmp_path}/products.zip",
        "--shortages",
        f"{tmp_path}/shortages.zip",
    ]

    assert (
        main(["stage-csv", root, staging_dir, *export_args])
        == main(["load-csv", root, staging_dir])
        == 0
    )
    assert collect_rows(warehouse.read("contacts")) == [(1, 1, "a,\nb")]

    (tmp_path / "products.zip").write_bytes(products_zip[:-30])
    with pytest.raises(
        UnreadableArchive, match="no readable archive of the dataset ndc"
    ):
        main(["refresh", root, *export_args])
    assert collect_rows(warehouse.read("enriched").select("product_ndc")) == [
        ("0001-01",)
    ]


def test_load_csv(warehouse, tmp_path):
    for table_name in STAGED_SCHEMAS:
        (tmp_path / f"{table_name}.csv").write_text(
            "product_ndc,package_ndc\n0001-01,0001-01-1\n"
        )
    assert main(["load-csv", warehouse.root.location, str(tmp_path)]) == 0
    assert main(["enrich", warehouse.root.location]) == 0
    assert collect_rows(
        warehouse.read("enriched").select("shortage_id", "product_ndc")
    ) == [(1, "0001-01")]


def test_command_is_required():
    with pytest.raises(SystemExit):
        main([])
