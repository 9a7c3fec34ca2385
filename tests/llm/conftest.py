import pytest

from ligandry.operators import skew
from tests.helpers import settings


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark, monkeypatch):
    """Run a test twice: with the default settings, and with broadcast joins disabled."""
    if request.param == "broadcast":
        yield
        return
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    with settings(spark, {"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}):
        yield
