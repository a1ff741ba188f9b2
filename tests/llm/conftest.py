"""Fixtures for the corpus operator tests."""

import pytest
from hypothesis import HealthCheck, settings

from tillbook.llm import frames
from tillbook.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tillbook.llm.tokenizing import get_tokenizer_path

# Keep Hypothesis runs deterministic regardless of machine load.
settings.register_profile(
    "steady",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("steady")


@pytest.fixture(autouse=True)
def small_portions(monkeypatch):
    """Reduce the batch size so a few rows span several batches and the long text exceeds one."""
    monkeypatch.setattr(frames, "PORTION_BYTES", 50_000)


@pytest.fixture(scope="session", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def tokenizer_file(request):
    return get_tokenizer_path(request.param)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain
