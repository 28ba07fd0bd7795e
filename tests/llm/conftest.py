import pytest

from loanloom.llm import frames


@pytest.fixture
def no_broadcast(monkeypatch):
    """Disable lookup broadcasts and lower the salting threshold so repeated keys count as hot keys."""
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(frames, "ROWS_PER_SALT", 3)


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request):
    if request.param == "salted":
        request.getfixturevalue("no_broadcast")
