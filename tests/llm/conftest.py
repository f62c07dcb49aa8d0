"""Fixtures for the public tokenizer and for limits that exercise large-group code paths on small inputs."""

import pytest
from tokenizers import Tokenizer

from millrace.llm.linking import BLOCK_BYTES
from millrace.llm.token_ids import DEFAULT_TOKENIZER, tokenizer_file
from millrace.session import session_settings
from tests.helpers import TINY_LIMITS


@pytest.fixture(params=["default limits", "tiny limits"])
def any_limits(request, spark):
    overrides = TINY_LIMITS | {
        BLOCK_BYTES.key: str(5 * 32 * 2**10),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, overrides if request.param == "tiny limits" else {}):
        yield


@pytest.fixture(scope="session")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file(DEFAULT_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
