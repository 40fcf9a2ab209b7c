import pytest

from panelrisk.llm.pii_examples import create_synthetic_examples
from panelrisk.llm.span_tagger import SpanTagger


@pytest.fixture(scope="session")
def tagger(spark) -> SpanTagger:
    return SpanTagger.fit(create_synthetic_examples(spark))
