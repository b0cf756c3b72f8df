import pytest

from stratalog import settings
from stratalog.llm import corpus


@pytest.fixture(params=["small", "large"])
def any_size(request, configure):
    """Run a test twice: with default settings, and forcing the plans for tables too large for a broadcast or one task."""
    if request.param == "large":
        configure(corpus.FINDINGS_BYTES.key, -1)
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
        configure(settings.MAX_TASK_NODES.key, 16)
        configure(settings.SALT_BUCKETS.key, 4)
