"""Text-corpus operators: curation, search and tokenisation of training documents."""
