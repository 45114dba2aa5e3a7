import pytest

from gamesift.llm.queries import resolve_tokenizer_path
from gamesift.llm.tasks import BATCH_SETTINGS


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return resolve_tokenizer_path()


@pytest.fixture
def fine_grained(spark):
    """Force many small batches and partitions so that small inputs cross batch and partition boundaries."""
    settings = {
        **dict.fromkeys(BATCH_SETTINGS, "4k"),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
