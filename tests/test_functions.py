"""The column expressions. All values, the malformed ones too, are made up for the tests."""

import csv
import io
from datetime import date

import pytest

from comarca.functions import encodings, text


def test_detects_encodings_that_need_transcoding_before_splitting():
    assert not any(
        map(encodings.is_natively_decodable, ["utf-16", "utf-32", "shift_jis", "cp037"])
    )
    assert all(
        map(encodings.is_natively_decodable, ["utf-8-sig", "latin1", "cp850", "ascii"])
    )
