"""DataFrame operators: cleaning, quality audits, reports and previews."""
