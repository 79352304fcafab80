import numpy as np
import pytest

from shiftgauge.llm.vectors import encode_sketches, decode_sketches, normalize_rows


@pytest.mark.parametrize("width", [1, 3, 64, 769])
def test_sketch_uses_four_bits_per_component_and_stays_within_error_bound(width):
    rng = np.random.default_rng(0)
    gaussian = rng.normal(size=(200, width))
    heavy_tailed = rng.standard_cauchy((200, width))
    unit_vectors = normalize_rows(np.concatenate([gaussian, heavy_tailed]))
    sketches, error_bounds = encode_sketches(unit_vectors)
    assert {len(sketch) for sketch in sketches.to_pylist()} == {(width + 1) // 2}
    quantization_errors = np.linalg.norm(
        decode_sketches(sketches)[:, :width] - unit_vectors, axis=1
    )
    assert (quantization_errors < error_bounds).all()
    assert error_bounds[:200].mean() < 0.15
