"""Word lists for realistic synthetic values. Family names, towns and streets are fictional combinations of parts."""

from itertools import product


def _combine_words(prefixes: str, suffixes: str, separator: str = "") -> list[str]:
    return [
        separator.join(pair) for pair in product(prefixes.split(), suffixes.split())
    ]


GIVEN_NAMES = """Ada Aiko Alan Amara Anders Anika Arjun Beatriz Boris Bruno Carmen Chidi Clara Dalia Daniel Dmitri Elena
    Elias Emeka Esther Farah Felix Freya Gabriel Greta Hana Hassan Hugo Imani Ingrid Isaac Jamal Jonas Julia Kenji Kira
    Lars Leila Lucas Malik Marta Mateo Mei Nadia Nils Noor Olga Omar Oscar Paula Priya Rafael Rosa Samir Sofia Tariq
    Tessa Vera Yusuf Zoe""".split()

FAMILY_NAMES = _combine_words(
    "Alder Bram Cald Dun Ever Fair Gar Holl Kings Lang Nor Pem",
    "bourne by combe croft den field ley more ridge wick",
)

TOWNS = _combine_words(
    "Ash Birch Clay Elm Fox Glen Hazel Mill Oak Stone",
    "bridge dale ford gate haven mouth port ton",
)

STREETS = _combine_words(
    "Abbey Beacon Canal Chapel Garden Harbour Linden Market Meadow Orchard Quarry Station",
    "Avenue Close Crescent Drive Lane Road Street Way",
    " ",
)

PROVINCES = _combine_words(
    "North South East West Upper Lower",
    "Fenland Lakeside Moorland Riverlands Wolds",
    " ",
)

COUNTRIES = [
    "Argentina",
    "Australia",
    "Austria",
    "Belgium",
    "Brazil",
    "Canada",
    "Chile",
    "China",
    "Colombia",
    "Denmark",
    "Egypt",
    "Finland",
    "France",
    "Germany",
    "Ghana",
    "Greece",
    "India",
    "Indonesia",
    "Ireland",
    "Italy",
    "Japan",
    "Kenya",
    "Mexico",
    "Morocco",
    "Netherlands",
    "New Zealand",
    "Nigeria",
    "Norway",
    "Peru",
    "Poland",
    "Portugal",
    "South Africa",
    "Spain",
    "Sweden",
    "Switzerland",
    "Thailand",
    "United Kingdom",
    "United States",
    "Vietnam",
]

PET_NAMES = """Biscuit Button Clover Comet Fig Ginger Hazel Juniper Maple Mochi Noodle Olive Pebble Pepper Pickle Rusty
    Shadow Sprout Toffee Waffle Willow Ziggy""".split()

FILLER_WORDS = """account again agreed before call changed checked copy delivery follow form later letter needs new note order
    paid pending please received reply review sent soon the to today update waiting""".split()
