"""The regression's QR factorisation includes null flags only for columns that have missing values."""

from unittest import mock

import numpy as np
import pytest

from matchform.operators import regression


@pytest.mark.parametrize("n_gaps", [0, 30, 500])
def test_qr_factorisation_skips_all_zero_null_flags(n_gaps):
    block = np.random.default_rng(0).normal(size=(500, 8))
    block[:n_gaps, 2] = np.nan
    with mock.patch.object(np.linalg, "qr", wraps=np.linalg.qr) as qr_spy:
        factor = regression._qr_factor_with_null_flags(block)
    augmented = np.hstack(
        [np.nan_to_num(block[:, :-1]), np.isnan(block[:, 1:-1]), block[:, -1:]]
    )
    np.testing.assert_allclose(factor.T @ factor, augmented.T @ augmented, atol=1e-9)
    assert (
        sum(call.args[0].size for call in qr_spy.call_args_list) < 0.7 * augmented.size
    )
