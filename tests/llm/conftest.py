from unittest.mock import patch

import pytest


@pytest.fixture
def too_large_to_broadcast(spread_out):
    """Simulate a large corpus, so decisions are joined to documents by shuffle, not broadcast."""
    with patch("riskloom.operators.joins._measured_bytes", return_value=2**40):
        yield
