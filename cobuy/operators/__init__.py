"""DataFrame operators: preparation, similarity graph, recommendation, evaluation, audits."""
