"""Declarative secret detection rules, versioned by content hash."""

from __future__ import annotations

import hashlib
import json
from dataclasses import astuple, dataclass


@dataclass(frozen=True)
class Rule:
    """A rule that reports leftmost, non-overlapping regex matches whose value meets a minimum length.

    Attributes:
        kind: the label for this rule's findings.
        pattern: a Java regular expression that must not match the empty string.
        value_group: the capture group that contains the secret value. A finding spans the whole match.
        min_length: the minimum number of characters in that group.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 0

    @property
    def version(self) -> str:
        """An identifier derived from all fields, so that editing a rule triggers a full rescan with it."""
        return f"{self.kind}@{hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:12]}"


DEFAULT_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule(
        "pem",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{11,31}-----)?",
    ),
    Rule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}+"),
    Rule("bearer", r"Bearer [A-Za-z0-9._~+/-]{20,}+=*"),
)
