"""Split one stored result page into product cards with their raw field texts.

A small per-page helper run inside ``mapInArrow``.  It tracks open elements
with Python's standard ``html.parser`` so that a card ends exactly where its
``div`` closes and field lookups never see markup outside the card.  Texts are
returned raw (character references decoded, white space kept); all parsing of
prices, ratings and counts happens afterwards in Spark column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from html.parser import HTMLParser

# Elements that never have content, so they are never pushed on the stack.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

CARD_ATTR = ("data-component-type", "s-search-result")

# Title candidates in priority order: (tag, class token).
TITLE_CANDIDATES = (
    ("h2", "a-size-mini"),
    ("h2", "a-size-medium"),
    ("span", "a-size-medium"),
    ("span", "a-size-base-plus"),
)

# The only elements that hold fields of a card.
FIELD_TAGS = frozenset({"a", "h2", "span"})

FIELDS = (
    "data_asin",
    "price_whole",
    "price_fraction",
    "rating_text",
    "review_text",
    "title_text",
    "link_label",
    "link_text",
)


class _Capture:
    """Text gathered for one field of one card while its element is open."""

    __slots__ = ("card", "field", "parts")

    def __init__(self, card, field):
        self.card = card
        self.field = field
        self.parts = []


class _Card:
    def __init__(self, asin, position):
        self.values = {"data_asin": asin}
        self.position = position
        self.title_first = {}
        self.title_link = {}
        self.seen_link = False


class CardParser(HTMLParser):
    """Collects the cards of one page; ``cards`` holds one dict per card.

    A card inside another is a card of its own, and its fields also count as
    content of the outer one.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.cards: list[dict] = []
        self._stack: list[tuple[str, Sequence[_Capture], _Card | None]] = []
        self._open: list[_Card] = []
        # The captures of all elements on the stack, outermost first.
        self._captures: list[_Capture] = []

    def _wanted(self, card: _Card, tag: str, a: dict, classes: set[str]) -> list[_Capture]:
        """Captures for the fields of ``card`` that this element starts."""
        v = card.values
        fields = []
        if tag == "span":
            if "a-price-whole" in classes:
                fields.append("price_whole")
            if "a-price-fraction" in classes or "a-price_fraction" in classes:
                fields.append("price_fraction")
            if "a-icon-alt" in classes:
                fields.append("rating_text")
            if "a-size-base" in classes and a.get("dir") == "auto":
                fields.append("review_text")
        fields = [f for f in fields if f not in v]
        v.update(dict.fromkeys(fields))
        for rank, (t, cls) in enumerate(TITLE_CANDIDATES):
            if tag == t and cls in classes and rank not in card.title_first:
                card.title_first[rank] = None
                fields.append(("title", rank))
        if tag == "a":
            for cap in self._captures:
                if cap.card is card and cap.field[0] == "title" and cap.field[1] not in card.title_link:
                    card.title_link[cap.field[1]] = None
                    fields.append(("title_link", cap.field[1]))
            if "a-link-normal" in classes and not card.seen_link:
                card.seen_link = True
                v["link_label"] = a.get("aria-label")
                v["link_text"] = None
                fields.append("link_text")
        return [_Capture(card, f) for f in fields]

    def handle_starttag(self, tag, attrs):
        if tag in VOID_ELEMENTS:
            return
        caps, started = (), None
        if tag in FIELD_TAGS:
            if self._open:
                a = {k: (v if v is not None else "") for k, v in attrs}
                classes = set(a.get("class", "").split())
                caps = [cap for card in self._open for cap in self._wanted(card, tag, a, classes)]
                self._captures += caps
        elif tag == "div":
            a = {k: (v if v is not None else "") for k, v in attrs}
            if a.get(CARD_ATTR[0]) == CARD_ATTR[1]:
                started = _Card(a.get("data-asin"), len(self.cards))
                self.cards.append({})
                self._open.append(started)
        self._stack.append((tag, caps, started))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS and self._stack and self._stack[-1][0] == tag:
            self._close_top()

    def handle_data(self, data):
        for cap in self._captures:
            cap.parts.append(data)

    def handle_endtag(self, tag):
        if self._stack and self._stack[-1][0] == tag:
            self._close_top()
            return
        if not any(t == tag for t, _, _ in self._stack):
            return
        while self._stack:
            top = self._stack[-1][0]
            self._close_top()
            if top == tag:
                break

    def _store(self, cap: _Capture):
        text = "".join(cap.parts)
        if isinstance(cap.field, tuple):
            kind, rank = cap.field
            (cap.card.title_first if kind == "title" else cap.card.title_link)[rank] = text
        else:
            cap.card.values[cap.field] = text

    def _close_top(self):
        _, caps, started = self._stack.pop()
        if caps:
            del self._captures[-len(caps):]
            for cap in caps:
                self._store(cap)
        if started is not None:
            self._finish_card(self._open.pop())

    def _finish_card(self, card: _Card):
        out = {f: card.values.get(f) for f in FIELDS}
        if card.title_first:
            rank = min(card.title_first)
            link = card.title_link.get(rank)
            out["title_text"] = link if rank in card.title_link else card.title_first[rank]
        self.cards[card.position] = out

    def close(self):
        super().close()
        while self._stack:
            self._close_top()


def parse_cards(html: str) -> list[dict]:
    """The cards of one page, in document order."""
    parser = CardParser()
    parser.feed(html)
    parser.close()
    return parser.cards
