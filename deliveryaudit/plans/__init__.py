"""End-to-end jobs: audit report, model training, review sample and verdict restatement."""
