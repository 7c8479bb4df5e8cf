"""PII detection using exact rules, plus a character-level BiLSTM-CRF for the cases they miss."""
