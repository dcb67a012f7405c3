"""Tests for reply validation, the chat categorizer and the HTTP client. All tokens, hosts and replies are fake."""

import http.client
import json
import pickle
from unittest import mock

import pytest

from labelmill.categorizers.chat import CORRECTION_PROMPT, ChatCategorizer
from labelmill.categorizers.protocol import BatchRequest, format_reply, read_reply
from labelmill.categorizers.rules import RuleCategorizer
from labelmill.endpoint import HttpEndpoint, Response
from labelmill.errors import SettingsError
from labelmill.sinks.senders import HttpSender, PostRequest
from tests.odd_tables import REPLIES


@pytest.fixture
def https(monkeypatch):
    """Mock ``HTTPSConnection`` so that tests make no network calls."""
    connection_cls = mock.Mock()
    connection_cls.return_value.getresponse.return_value = mock.Mock(
        status=201, read=lambda: "diterima ✓".encode()
    )
    monkeypatch.setattr(http.client, "HTTPSConnection", connection_cls)
    return connection_cls


@pytest.mark.parametrize(
    ("text", "verdict"), REPLIES, ids=[verdict for _, verdict in REPLIES]
)
def test_verdict_reports_first_validation_error(text, verdict):
    assert read_reply(text, ["a", "b"]).verdict == verdict


def test_handles_adversarial_replies_without_raising():
    assert read_reply("[" * 200_000, []).verdict == "not_json"
    assert read_reply("9" * 10_000, []).verdict == "not_object"
    assert read_reply(format_reply("Barang", [("a", ["\ud83d"])]), ["a"]).mappings == [
        ("a", ["?"])
    ]


@pytest.mark.parametrize(
    ("value", "labels"),
    [
        (
            "meja\xa0rapat DAN kursi dan meja rapat",
            ["meja rapat", "kursi", "meja rapat"],
        ),
        ("dan dandang nasi dan dan", ["dandang nasi"]),
        ("a b c d e f dan g", ["a b c d e", "g"]),
        ("Dan", ["Lainnya"]),
    ],
)
def test_rule_categorizer_splits_labels_on_conjunction(value, labels):
    assert RuleCategorizer.labels(value) == labels


def test_posts_reuse_connection_and_set_token_idempotency_key_and_timeout(https):
    sender = HttpSender(
        HttpEndpoint("https://api.example:8443/base/", "/rows?v=1", " made-up-token ")
    )
    responses = [
        sender(PostRequest(f"run-{number}", number, 1, '{"rows": ["é"]}'))
        for number in (1, 2)
    ]

    assert responses == [Response(201, "diterima ✓")] * 2
    https.assert_called_once_with("api.example", 8443, timeout=30)
    https.return_value.request.assert_called_with(
        "POST",
        "/base/rows?v=1",
        '{"rows": ["é"]}'.encode(),
        {
            "Content-Type": "application/json",
            "Authorization": "Bearer made-up-token",
            "Idempotency-Key": "run-2",
        },
    )
    assert "made-up-token" not in repr(sender)
    assert (
        pickle.loads(pickle.dumps(sender)).endpoint.url
        == "https://api.example:8443/base/rows?v=1"
    )


def test_omits_authorization_header_without_token(https):
    HttpEndpoint("https://api.example", "rows").post("{}")
    assert https.return_value.request.call_args.args[3] == {
        "Content-Type": "application/json"
    }


def test_https_post_tunnels_through_proxy_unless_host_is_in_no_proxy(
    https, monkeypatch
):
    monkeypatch.setenv("https_proxy", "http://made:up@proxy.example:3128")
    monkeypatch.setenv("no_proxy", "near.example")
    for host in ("api.example", "near.example"):
        HttpEndpoint(f"https://{host}", "rows").post("{}")
    assert [call.args for call in https.call_args_list] == [
        ("proxy.example", 3128),
        ("near.example", None),
    ]
    proxy_headers = {"Proxy-Authorization": "Basic bWFkZTp1cA=="}
    https.return_value.set_tunnel.assert_called_once_with(
        "api.example", None, proxy_headers
    )


def test_http_post_sends_absolute_url_to_proxy(https, monkeypatch):
    monkeypatch.setenv("http_proxy", "proxy.example")
    monkeypatch.setattr("http.client.HTTPConnection", https)
    HttpEndpoint("http://api.example", "rows").post("{}")
    assert https.call_args.args == ("proxy.example", 80)
    assert https.return_value.request.call_args.args[1] == "http://api.example/rows"


@pytest.mark.parametrize(
    ("header", "seconds"),
    [("7", 7), ("Wed, 21 Oct 2015 07:28:00 GMT", 0), (None, None)],
)
def test_parses_retry_after_header_when_rate_limited(https, header, seconds):
    https.return_value.getresponse.return_value.configure_mock(
        status=429, getheader=lambda _: header
    )
    assert HttpEndpoint("https://api.example", "rows").post("{}").retry_after == seconds


def test_reconnects_after_connection_failure(https):
    https.return_value.request.side_effect = [TimeoutError(), None]
    endpoint = HttpEndpoint("https://api.example", "rows")
    with pytest.raises(TimeoutError):
        endpoint.post("{}")
    assert endpoint.post("{}").accepted
    assert https.call_count == 2


@pytest.mark.parametrize(
    ("base_url", "path"),
    [(" ", "rows"), ("https://api.example", ""), ("api.example", "rows")],
)
def test_rejects_incomplete_urls(base_url, path):
    with pytest.raises(SettingsError):
        HttpEndpoint(base_url, path)


def test_chat_sends_values_as_json_and_correction_prompt_only_when_requested():
    endpoint = mock.Mock()
    endpoint.post.return_value = Response(
        200, json.dumps({"choices": [{"message": {"content": "jawaban"}}]})
    )
    categorizer = ChatCategorizer(endpoint, "model-a")
    request = BatchRequest("title", "Uraian", ['pipa 3"'])

    assert (
        categorizer(request)
        == categorizer(request._replace(correction=True))
        == "jawaban"
    )
    initial_body, correction_body = (
        json.loads(call.args[0]) for call in endpoint.post.call_args_list
    )
    assert (initial_body["model"], initial_body["temperature"]) == ("model-a", 0)
    assert json.loads(initial_body["messages"][-1]["content"]) == {
        "column_name": "title",
        "column_hint": "Uraian",
        "raw_values": ['pipa 3"'],
    }
    assert correction_body["messages"] == [
        *initial_body["messages"],
        {"role": "user", "content": CORRECTION_PROMPT},
    ]


def test_chat_error_response_raises_connection_error():
    endpoint = mock.Mock(post=lambda body: Response(429, "slow down"))
    with pytest.raises(ConnectionError, match="429: slow down"):
        ChatCategorizer(endpoint, "model-a")(BatchRequest("title", None, ["a"]))


def test_connect_requires_url_api_key_and_model():
    with pytest.raises(SettingsError, match="llm_api_key, llm_model"):
        ChatCategorizer.connect("https://chat.example/v1", " ", None)
    categorizer = ChatCategorizer.connect(
        "https://chat.example/v1", "made-up-key", "model-a"
    )
    assert categorizer.endpoint.url == "https://chat.example/v1/chat/completions"
