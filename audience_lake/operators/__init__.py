"""DataFrame-to-DataFrame operators: messages, Silver refinement, reports, replicas,
periods, summaries and landed responses."""
