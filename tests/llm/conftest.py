import pytest


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    """Return the directory of the smallest dataset."""
    return str(data_root / "sf0.001")
