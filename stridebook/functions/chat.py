"""Build congratulation messages and JSON payloads for the chat service."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    get,
    lit,
    pmod,
    replace,
    size,
    struct,
    to_json,
    transform,
    when,
)

from stridebook.functions.text import fill_template, literal_map, null_to_empty, strip

# The emoji that prefixes a congratulation message, by sport.
SPORT_EMOJIS = {
    "Running": "🏃",
    "Runing": "🏃",
    "Randonnée": "🏔",
    "Natation": "🏊",
    "Vélo": "🚴",
    "Tennis": "🎾",
    "Football": "⚽",
    "Rugby": "🏉",
    "Basketball": "🏀",
    "Badminton": "🏸",
    "Judo": "🥋",
    "Boxe": "🥊",
    "Escalade": "🧗",
    "Triathlon": "🏅",
    "Voile": "⛵",
    "Équitation": "🐎",
    "Tennis de table": "🏓",
}
DEFAULT_EMOJI = "💪"
UNKNOWN_NAME = "Salarié"

# Templates for distance-based sports, where {what} is the distance.
DISTANCE_TEMPLATES = {
    "Running": [
        "Foulée après foulée, {what} bouclés en {duration}.",
        "Chrono arrêté à {duration} sur {what}.",
    ],
    "Randonnée": [
        "Grand bol d'air : {duration} de marche sur {what}.",
        "Sac posé après {what} et {duration}.",
    ],
    "Natation": [
        "De longueur en longueur, {what} en {duration}.",
        "{duration} de brasses, soit {what}.",
    ],
    "Vélo": [
        "Le compteur affiche {what} après {duration}.",
        "{duration} en selle pour {what} de route.",
    ],
}
# Templates for all other activities, where {what} is the sport.
SESSION_TEMPLATES = [
    "Au programme du jour : {what}, durée {duration}.",
    "Une ligne de plus au carnet : {what} ({duration}).",
    "Pause {what} bien méritée, {duration} au chrono.",
]
FOOTER = "{emoji} *{sport}* · Carnet sportif"


def sport_emoji(sport: Column) -> Column:
    """Look up the emoji for an already trimmed sport name, falling back to `DEFAULT_EMOJI`."""
    return coalesce(literal_map(SPORT_EMOJIS)[sport], lit(DEFAULT_EMOJI))


def greeting(emoji: Column, first_name: Column, last_name: Column) -> Column:
    """Format a greeting such as '🏃 Bravo Lina Vermont !'. A null last name defaults to 'Salarié'."""
    first = null_to_empty(strip(first_name))
    last = coalesce(strip(last_name), lit(UNKNOWN_NAME))
    return fill_template(
        "{emoji} Bravo {first} {last} !", emoji=emoji, first=first, last=last
    )


def format_activity_sentence(
    activity_id: Column, sport: Column, distance: Column, duration: Column
) -> Column:
    """Describe an activity using a template chosen by hashing its id, so replays produce the same text."""
    use_distance = sport.isin(*DISTANCE_TEMPLATES) & (distance != "")
    templates = when(use_distance, literal_map(DISTANCE_TEMPLATES)[sport]).otherwise(
        lit(SESSION_TEMPLATES)
    )
    template = get(templates, pmod(F.hash(activity_id), size(templates)))
    # Substitute the sport last: it is free text and could otherwise be mistaken for a placeholder.
    with_duration = replace(template, lit("{duration}"), duration)
    return replace(
        with_duration, lit("{what}"), when(use_distance, distance).otherwise(sport)
    )


def format_comment(comment: Column) -> Column:
    """Format the comment in italics and quotes; null if it is null, blank or 'None'."""
    text = strip(comment)
    return when(~text.isin("", "None"), fill_template('_"{text}"_', text=text))


def field(title: str, value: Column) -> Column:
    """Format a payload field as a title and a value; null if the value is null."""
    return concat(lit(f"*{title}*\n"), value)


def payload(message: Column, fields: Sequence[Column], footer: Column) -> Column:
    """Build the JSON body of a chat post from the message, any non-null fields, and a footer."""
    markdown_fields = transform(array_compact(array(*fields)), _build_markdown_text)
    blocks = array(
        _build_block("section", text=_build_markdown_text(message)),
        when(
            coalesce(*fields).isNotNull(),
            _build_block("section", fields=markdown_fields),
        ),
        _build_block("context", elements=array(_build_markdown_text(footer))),
    )
    body = struct(array_compact(blocks).alias("blocks"), message.alias("text"))
    return to_json(body, {"ignoreNullFields": "true"})


def count_blocks(fields: Sequence[Column]) -> Column:
    """Return the number of blocks that `payload` produces."""
    return when(coalesce(*fields).isNotNull(), 3).otherwise(2)


def _build_markdown_text(text: Column) -> Column:
    return struct(lit("mrkdwn").alias("type"), text.alias("text"))


def _build_block(block_type: str, **content: Column) -> Column:
    """Build a block struct. All blocks share a schema to fit in one array; null fields are omitted from the JSON."""
    struct_fields = [
        content.get(name, lit(None)).alias(name)
        for name in ("text", "fields", "elements")
    ]
    return struct(lit(block_type).alias("type"), *struct_fields)
