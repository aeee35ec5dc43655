import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def samples() -> dict[str, str]:
    return {
        name: str(Path(os.environ["TEST_DATA_DIR"]) / name)
        for name in ("sf0.001", "sf0.01", "sf0.1")
    }
