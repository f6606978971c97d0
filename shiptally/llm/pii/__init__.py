"""Detect and redact personally identifiable information (PII) using weak supervision.

High-recall patterns generate candidate spans. Regex, gazetteer and context labelers vote on each
candidate, EM estimates each labeler's reliability from their agreement across the corpus, and a
span classifier is trained on the resulting soft labels. No labeled data is required. Well-formed
email addresses, IPv4 addresses, card numbers and international phone numbers are base spans, which
are always reported; the classifier detects additional spans.

Null text is treated as empty: it has no spans, and `redact` leaves it null. Base spans of different
kinds may overlap. A classifier span contained in another span is dropped; among spans with the same
offsets, the highest-scoring one is kept. Each row is processed independently, regardless of its
`doc_id`. Other columns are ignored, and `redact` passes them through. Empty input produces empty
output, and fitting on it yields a model that relies only on the labelers' votes. Long texts are
scanned in linear time without truncation.
"""

from shiptally.llm.pii.detection import PiiModel, find_pii, fit_pii_model, redact

__all__ = ["PiiModel", "find_pii", "fit_pii_model", "redact"]
