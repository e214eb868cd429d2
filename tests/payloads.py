"""Build test payloads in the format the collectors store. All IDs, addresses and names are synthetic."""

from __future__ import annotations

import json
from collections.abc import Sequence

# Deliberately malformed synthetic payloads: none is a single complete JSON object or array.
MALFORMED_JSON = [
    None,
    "",
    " ",
    "oops",
    "7",
    '"text"',
    "null",
    '{"a":',
    '{"a":1}}',
    "{} {}",
    "{},{}",
    "{'a':1}",
    "[1,]",
]


def tick(**prices: tuple) -> bytes:
    """Build a tick message from each asset's ``(today, yesterday)`` USD prices."""
    return json.dumps(
        {
            asset: dict(zip(("usd", "usd_yesterday"), pair))
            for asset, pair in prices.items()
        }
    ).encode()


def history(*points: object) -> str:
    return json.dumps({"prices": points})


def make_tx_summary(txid: str, fee: int = 10, vsize: int = 100) -> dict:
    return {"txid": txid, "fee": fee, "vsize": vsize, "value": 1_000}


def output(value: int = 90, address: str | None = "payee") -> dict:
    script = {
        "scriptpubkey": "00",
        "scriptpubkey_asm": "OP_0",
        "scriptpubkey_type": "p2wpkh",
    }
    return {"value": value, **script, "scriptpubkey_address": address}


def make_tx_input(
    txid: str = "outside",
    vout: int = 0,
    value: int = 100,
    address: str | None = "payer",
) -> dict:
    script = {
        "scriptsig": "",
        "scriptsig_asm": "",
        "is_coinbase": False,
        "sequence": 2**32 - 1,
        "witness": ["aa"],
    }
    return {"txid": txid, "vout": vout, "prevout": output(value, address), **script}


def transaction(txid: str = "t", **overrides: object) -> dict:
    """Build a valid unconfirmed Bitcoin transaction, then apply the field ``overrides``."""
    defaults = {"version": 2, "locktime": 0, "size": 200, "weight": 401, "fee": 10}
    return {
        "txid": txid,
        **defaults,
        "vin": [make_tx_input()],
        "vout": [output()],
        "status": {"confirmed": False},
        **overrides,
    }


def explorer_row(
    txid: str = "0xabc",
    sender: tuple[str, str] = ("0x111", "Shop"),
    recipient: tuple[str, str] = ("0x222", "0x22...2"),
    block: object = 19,
    amount: str = "0.5 ETH",
    method: str = "Transfer",
    fee: str = "0.00042",
) -> str:
    """Build an Ethereum explorer HTML table row. ``sender`` and ``recipient`` are ``(address, label)`` pairs."""

    def render_address(address: str, label: str) -> str:
        return f'<a href="#">{label}</a><a title="Copy Address" data-clipboard-text="{address}"></a>'

    link = f'<a class="hash myFnExpandBox_searchVal">{txid}</a>'
    amounts = f"<span>{amount}</span><span>$1,125.38</span>"
    cells = [
        "",
        link,
        method,
        block,
        "5 secs ago",
        "",
        "",
        render_address(*sender),
        "",
        render_address(*recipient),
        amounts,
        fee,
    ]
    return "<tr>" + "".join(f"<td>{cell}</td>" for cell in cells) + "</tr>"


def explorer_page(rows: Sequence[str]) -> str:
    return f"<html><table><tr><th>Hash</th></tr>{''.join(rows)}</table></html>"
