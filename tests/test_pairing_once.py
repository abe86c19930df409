"""Test that the pairing evaluation pairs match sides only once and cleans up its intermediate tables."""

from unittest import mock

from matchform.features import sides
from matchform.models.evaluation import evaluate_pairing
from matchform.sources import scratch
from matchform.sources.landed import STORED_MATCHES


def test_pairs_sides_once_and_cleans_up_scratch_tables(
    spark, crowded_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    with mock.patch.object(
        sides, "_with_mirror_image", wraps=sides._with_mirror_image
    ) as pairing_spy:
        real, mirrored = sorted(
            evaluate_pairing(STORED_MATCHES.read(spark, crowded_dir)).collect()
        )
    assert pairing_spy.call_count == 1 and not list(tmp_path.rglob("*.parquet"))
    assert real.n_mispaired == 0 < mirrored.n_mispaired < mirrored.n_test == real.n_test
