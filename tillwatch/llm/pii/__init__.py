"""PII detection and redaction using candidate generation and gradient boosting.

High-recall generators produce overlapping candidate spans (``candidates``). Boosted trees score
each span on its format and context (``features``), and calibrated thresholds select the spans to
redact (``model``). The fitted trees compile to a SQL expression, so scanning a corpus is a
projection with no shuffle.
"""
