"""A copy of the request log without passwords, card numbers or usable tokens."""

from __future__ import annotations

import hashlib
import hmac
import json
import re
import secrets
from collections.abc import Iterator
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.schemas import SHOP_SCHEMAS
from shelfspark.sources.requests import FORM_TYPE, body_status, typed_fields

SECRET_KEYS = {"password", "creditcard"}
HIDDEN = "***"


class _Number(str):
    """A JSON number as it was written."""


class _Pairs(list):
    """The members of a JSON object in order, repeated keys included."""


def hide(value: str) -> str:
    """What stands for a secret: a card keeps its last four digits, anything else keeps nothing."""
    return f"****-****-****-{value[-4:]}" if re.fullmatch("4[0-9]{15}", value) else HIDDEN


def _write_json(value: object, secret: bool = False) -> str:
    if secret and value is not None and value != "":
        return json.dumps(hide(value if isinstance(value, str) else ""))
    if isinstance(value, _Number):
        return value
    if isinstance(value, _Pairs):
        return "{" + ",".join(f"{json.dumps(k)}:{_write_json(v, k.lower() in SECRET_KEYS)}" for k, v in value) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_write_json, value)) + "]"
    return json.dumps(value)


def redact_json(body: str) -> str:
    """The body with the values of secret keys hidden at any depth; hidden whole when it cannot be read."""
    try:
        return _write_json(json.loads(body, object_pairs_hook=_Pairs, parse_int=_Number, parse_float=_Number))
    except (ValueError, RecursionError):
        return HIDDEN


def redact_form(body: str) -> str:
    """The URL-encoded form with the values of secret keys hidden."""
    fields = []
    for field in body.split("&"):
        key, equals, value = field.partition("=")
        secret = unquote_plus(key).lower() in SECRET_KEYS and value
        fields.append(f"{key}={hide(unquote_plus(value))}" if secret else f"{key}{equals}{value}")
    return "&".join(fields)


def redact_request_log(requests: DataFrame, key: bytes | None = None) -> DataFrame:
    """One row per distinct seq, with secrets hidden in `body` and `session` in place of `authorization`.

    Unreadable bodies are hidden whole. `session` is a keyed digest: equal for equal
    authorization texts. Without `key` a new one is drawn, so nobody can test guesses against
    it later. Rows are redacted before copies are dropped, so that no shuffle file holds a secret.
    """
    key = key or secrets.token_bytes(32)
    names = [f.name for f in SHOP_SCHEMAS["api_requests"].fields]
    columns = ["session" if name == "authorization" else name for name in names]
    schema = requests.select(*names).withColumnRenamed("authorization", "session").schema
    status = body_status(typed_fields())
    form = F.coalesce("content_type", F.lit("")).startswith(FORM_TYPE)
    kind = F.when(status != "OK", status).when(form, "FORM").otherwise("JSON")
    judged = requests.select(*names, kind.alias("_kind"))
    redact = {"FORM": redact_form, "JSON": redact_json, "BAD_BODY": lambda body: HIDDEN, "NO_BODY": lambda body: None}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = {
                "body": [redact[kind](body) for kind, body in zip(*(batch.column(c).to_pylist() for c in ("_kind", "body")))],
                "session": [None if text is None else hmac.new(key, text.encode(), hashlib.sha256).hexdigest()
                            for text in batch.column("authorization").to_pylist()]}
            yield pa.RecordBatch.from_arrays(
                [pa.array(made[c], pa.string()) if c in made else batch.column(c) for c in columns], names=columns)

    return judged.mapInArrow(run, schema).dropDuplicates(["seq"])
