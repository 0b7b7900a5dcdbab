"""Secret scanning tests. All credentials are fake and built to avoid triggering secret scanners."""

import hashlib
import re
from collections import Counter
from dataclasses import replace

import pytest
from strongroom.llm.jobs import secret_findings
from tests.llm.support import (
    to_multiset,
    documents,
    read_rows,
    uses_python_execution,
)

HEX = "0123456789abcdef"
ACCESS_KEY = "AKIA" + "X" * 14
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def compute_reference_findings(text):
    findings = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def findings_by_path(scanned_df):
    return Counter(
        (*row.path, *map(tuple, row.findings)) for row in scanned_df.collect()
    )


def test_job_matches_brute_force_without_python_udfs(spark, data_dirs):
    expected = Counter()
    for row in read_rows(data_dirs["small"], "documents"):
        findings = compute_reference_findings(row["text"])
        spans = ",".join(":".join(map(str, finding)) for finding in findings)
        counts = (
            sum(finding[0] == kind for finding in findings) for kind in REFERENCE_RULES
        )
        expected[
            row["doc_id"], *counts, hashlib.sha256(spans.encode()).hexdigest(), spans
        ] += 1
    result_df = secret_findings(spark, data_dirs["small"])
    assert to_multiset(result_df) == expected
    assert any(spans for *_, spans in expected) and not uses_python_execution(result_df)
