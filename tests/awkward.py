"""Small edge-case tables with ties, nulls, duplicates, malformed payloads and one hot ticker.

All data is synthetic, including the corrupted text.
"""

import html
import json
import random
from datetime import timedelta
from functools import cache
from tests.tables import MONDAY, timestamp_at

HOT = "HOT"
TICKERS = [
    "007",
    "BRK.B",
    "A+",
    "a+",
    "X/Y=%41",
    'Q"1,2',
    "ÄÖ",
    "Ｚ",
    "📈",
    "NA",
    "_X",
    "FLAT",
]
RUN_DATES = [MONDAY + timedelta(days) for days in range(4)]
RUNS = [(board, day) for board in range(5) for day in RUN_DATES]

_RATE_LIMIT_NOTICE = '{\n  "Information": "Slow down, please."\n}'
_EDGE_CASE_LABELS = [None, "", "neutral", "Bullish ", 'a|"b"\\', "two\r\nlines"]
_EDGE_CASE_VALUES = [
    "",
    " 1",
    "N/A",
    '"1,234"',
    '"7.5"',
    "0",
    "-1",
    "1.23456",
    "1e3",
    "٣",
    'a"b',
    "\\",
]
