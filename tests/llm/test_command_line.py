import pyarrow.parquet as pq
import pytest

from ratehouse.llm.__main__ import main
from tests.snapshots import snapshot


@pytest.mark.usefixtures("spark")
def test_packs_all_documents_with_minimal_padding(tmp_path):
    main(
        [
            "packed_sequences",
            f"--snapshot={snapshot('sf0.001')}",
            f"--output={tmp_path}/packed",
        ]
    )
    rows = pq.read_table(tmp_path / "packed").to_pylist()
    assert {doc_id for row in rows for doc_id in row["doc_ids"]} == set(range(200))
    assert sum(row["n_tokens"] for row in rows) > 0.98 * 2048 * len(rows)
