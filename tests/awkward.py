"""Synthetic edge-case test data. All names, addresses and corrupted values are fictitious.

Values are drawn from small pools so that ties, chains and boundary cases are common. Keys are
skewed: one hot key of each kind accounts for about a third of its table.
"""

import random

LARGE_ID = 2**40
MALFORMED_DATES = [
    None,
    "",
    "unknown",
    "2022-03",
    "20220314",
    "03/14/2022",
    "2022-3-14",
    "2022-02-30",
    "2023-02-29",
    "0000-00-00",
    "0000-01-01",
    " 2022-03-14",
    "2022-03-1 ",
    "2022-03-14\n",
    "2022-03-14T10:00",
    "２０２２-03-14",
]
BOUNDARY_DATES = [
    "2014-12-31",
    "2020-02-29",
    "2021-02-28",
    "2021-03-01",
    "2023-01-31",
    "2024-01-01",
    "2025-03-02",
    "2025-03-03",
    "2025-05-31",
    "2025-06-01",
    "2025-06-02",
]
BIRTH_DATES = [
    "1900-01-01",
    "1925-06-01",
    "2000-02-29",
    "2007-06-01",
    "2007-06-02",
    "2028-02-29",
]
FIRST_NAMES = [
    "Ana",
    " ana ",
    "ANA",
    "Éva",
    "éva",
    "Eva",
    "Bo",
    "Mei Li",
    "",
    " ",
    None,
]
LAST_NAMES = [
    "Oak",
    "oak ",
    "Elm",
    "Łęg",
    "ŁĘG",
    'O"Fir',
    "Ash, Jr",
    "Yew",
    "Fig",
    "",
    None,
]
ADDRESSES = [
    "1 Test Way",
    "1 TEST WAY ",
    "2 Mock Rd, Apt 3",
    "No fixed address",
    "",
    None,
]
STATUSES = ["Completed"] * 6 + ["No-Show"] * 5 + ["Scheduled"] * 2
STATUSES += ["Cancelled", "completed", "No-Show ", "", None]
RESULTS = ["Negative", "Positive", "Abnormal"] * 3 + [
    "Inconclusive",
    "positive",
    "",
    None,
]
OUTCOMES = [
    "Resolved",
    "Lost to Follow-Up",
    "Lost to Follow-Up",
    "Ongoing Monitoring",
    "",
    None,
]
