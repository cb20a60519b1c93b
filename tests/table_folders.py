import os

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def tables(sf: str = "sf0.01") -> str:
    """Folder of one scale of the tables."""
    return os.path.join(DATA_ROOT, sf)
