"""A small labelled table of private data that no fixed pattern describes, all of it made up.

Each template stands for one way of writing a secret or a phone number, or for
something that only looks like one. ``labelled_examples`` fills every template
a few times with random values; the marked parts are the labels.
"""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

#: <kind:value> is labelled; a value is a class of characters and a least and greatest length, or a form of digits.
TEMPLATES = [
    'token = "<secret:hex 32 64>"', "{w} token = '<secret:hex 24 40>' {w} {w}.", 'api_key: "<secret:any 20 44>"',
    "API_KEY=<secret:any 24 40>", "{w} {w} key: <secret:HEX 32 64> {w} {w}", "Authorization: Bearer <secret:any 24 64>",
    'password = "<secret:any 10 20>"', "secret_key = <secret:any 32 40> {w} {w}", '"access_token": "<secret:any 30 60>",',
    "{w} {w} = \"<secret:hex 40 40>\" {w} {w} {w}.", "{w} {W} TOKEN = \"<secret:HEX 40 40>\"!! {W} {W}!!",
    "export {W}_SECRET=\"<secret:any 20 44>\"", "| {w} | {w} = \"<secret:hex 40 40>\" | {w} |",
    "{w} {w} (<phone:###) ###-####> {w} {w}", "{w}: <phone:###-###-####>", "{w} {w} <phone:###-###-#### > {w} {w}.",
    "{W} <phone:0## #### ####>, {w} {w}", "{w} <phone:00## ## #######> {w}", "{w} {w} <phone:0#### ######>.", "{W}: <phone:###.###.####>",
    # Not private.
    "{w} {w} {w}, {w} {w}. {W} {w} {w} {w} {w} {w}.", "{w} {w}.\n{W} {w} {w}.\n{W}, {w} {w}.", "{W}\n{W} {w} {w}\n\n{W} {w}", "{W}!! {W} {W}!! {W} {W}.", "{w} {w} *** {w} $$$ {w} %%% {w}", "| {w} | {w} | {w} {w} |",
    "{w} {w} on ####-##-## {w} {w}", "{w} ##/##/#### ##:##:## {w}", "{w} #.#.# {w} {w} version #.#", "{w} {w} ####-#### {w}, {w} #,###,### {w}",
    "{w} ################ {w} {w}", "{w} {w} ######## {w} ########## {w}.", "ISBN ###-#-##-######-# {w}", "{w} = \"{w} {w}\" {w}", "{w} = {w}",
    "{w}: \"{w}\", {w}: #, {w}: \"####\"", "https://{w}.{w}.org/{w}/{w}-####.html?{w}=#", "{w} CC BY-NC #.# {w} {W}-#.#", "def {w}_{w}({w}, {w}=##): return {w}",
    "{w} {w} #ff##aa {w} {w}##", "{w} ({w} ####) {w} {w} (###) {w}", "{w} $##.## {w} ##% {w} ##-## {w} #-#", "{w} <{w} {w}=\"{w}-{w}\"> {w}", "{W} {w} '{w}' {w} \"{w}.\" {w}",
]
_CHARACTERS = {"hex": "0123456789abcdef", "HEX": "0123456789ABCDEF",
               "any": "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"}
_LETTERS = "eeeaaaonirtsldhcumpgbfvywkäéñü"


def filled(template: str, draw: random.Random) -> tuple[str, list[tuple[str, int, int]]]:
    """A text made from ``template``, and kind, start and end of each labelled part."""
    def word(match: re.Match) -> str:
        letters = "".join(draw.choices(_LETTERS, k=draw.randint(1, 12)))
        return letters if match[0] == "{w}" else draw.choice([letters.upper(), letters.capitalize()])

    def digits(form: str) -> str:
        return re.sub("#", lambda _: draw.choice("0123456789"), form)

    text, labels = "", []
    for part in re.split(r"(<(?:secret|phone):[^>]*>)", template):
        label = re.fullmatch(r"<(secret|phone):([^>]*)>", part)
        if not label:
            text += digits(re.sub(r"\{w\}|\{W\}", word, part))
            continue
        if label[1] == "secret":
            name, least, most = label[2].split()
            value = "".join(draw.choices(_CHARACTERS[name], k=draw.randint(int(least), int(most))))
        else:
            value = digits(label[2].strip())
        labels.append((label[1], len(text), len(text) + len(value)))
        text += value
    return text, labels


def labelled_examples(spark: SparkSession, per_template: int = 25, seed: int = 1) -> DataFrame:
    """The labelled table: ``text`` and its ``labels``, an array of kind, start and end (exclusive) in code points."""
    draw = random.Random(seed)
    return spark.createDataFrame([filled(t, draw) for t in TEMPLATES for _ in range(per_template)],
                                 "text string, labels array<struct<kind: string, start: int, end: int>>")
