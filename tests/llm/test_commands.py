"""Test the CLI commands on the sample corpus against plain substring searches."""

import pyarrow.parquet as pq

from tillroll.llm.__main__ import main


def read_column_by_key(path, key, column):
    table = pq.read_table(path)
    return dict(zip(table[key].to_pylist(), table[column].to_pylist()))


def test_leaks_command_flags_documents_containing_benchmark_items(
    spark, larger_sample_dir, tmp_path
):
    main(["leaks", larger_sample_dir, f"{tmp_path}/out"])
    texts = read_column_by_key(
        f"{larger_sample_dir}/documents.parquet", "doc_id", "text"
    )
    items = read_column_by_key(
        f"{larger_sample_dir}/benchmark.parquet", "item_id", "text"
    ).values()
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert read_column_by_key(tmp_path / "out", "doc_id", "contaminated") == expected


def test_licenses_command_detects_license_notices(spark, larger_sample_dir, tmp_path):
    main(["licenses", larger_sample_dir, f"{tmp_path}/out"])
    notices = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "MIT": "MIT License",
    }
    texts = read_column_by_key(
        f"{larger_sample_dir}/documents.parquet", "doc_id", "text"
    )
    expected = {
        doc_id: [name for name in notices if notices[name] in texts[doc_id]]
        for doc_id in texts
    }
    assert any(expected.values())
    assert read_column_by_key(tmp_path / "out", "doc_id", "licenses") == expected
