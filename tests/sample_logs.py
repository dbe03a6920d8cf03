"""Hand histories written for the tests.  All names, amounts and cards are
made up for the tests."""

# Antes, a partial all-in ante, a prefix nickname (Ann / Anna), a side pot,
# an uncalled bet and a finish.
SAMPLE_HAND = """PokerStars Hand #900001: Tournament #5001, $2.70+$0.30 USD Hold'em No Limit - Level IV (25/50) - 2024/01/09 20:05:00 BRT [2024/01/09 18:05:00 ET]
Table '5001 3' 6-max Seat #1 is the button
Seat 1: Anna (1000 in chips)
Seat 2: Ann (800 in chips)
Seat 4: hero (1200 in chips)
Seat 6: J. Doe (3 in chips)
Anna: posts the ante 5
Ann: posts the ante 5
hero: posts the ante 5
J. Doe: posts the ante 3 and is all-in
Ann: posts small blind 25
hero: posts big blind 50
*** HOLE CARDS ***
Dealt to hero [Kc Kd]
Anna: calls 50
Ann: folds
hero: raises 100 to 150
Anna: calls 100
*** FLOP *** [Ks 8h 3d]
hero: bets 200
Anna: folds
Uncalled bet (200) returned to hero
*** TURN *** [Ks 8h 3d] [8c]
*** RIVER *** [Ks 8h 3d 8c] [2s]
*** SHOW DOWN ***
hero: shows [Kc Kd] (a full house, Kings full of Eights)
hero collected 331 from side pot
J. Doe: shows [Qh 5c] (a pair of Eights)
hero collected 12 from main pot
J. Doe finished the tournament in 9th place
*** SUMMARY ***
Total pot 343 Main pot 12. Side pot 331. | Rake 0
Board [Ks 8h 3d 8c 2s]
Seat 1: Anna (button) folded on the Flop
Seat 2: Ann (small blind) folded before Flop
Seat 4: hero (big blind) showed [Kc Kd] and won (343) with a full house, Kings full of Eights
Seat 6: J. Doe showed [Qh 5c] and lost with a pair of Eights
"""

# Knockout hand: bounties on seat lines, a split elimination, a heads-up
# button that is also the small blind, seat 10, an ET-only header, a chat line
# that contains the hand marker, and a nickname with spaces, colon and parens.
KNOCKOUT_HAND = """PokerStars Hand #900002: Tournament #5002, $0.98+$0.25+$0.16 USD Hold'em No Limit - Level xl (100/200) - 2021/03/14 2:30:00 ET
Table '5002 7' 10-max Seat #10 is the button
Seat 3: Mr (X): y (5000 in chips, $0.25 bounty)
Seat 7: zed (4000 in chips, $0.50 bounty)
Seat 10: Ann (300 in chips, $0.25 bounty) is sitting out
Ann: posts small blind 100
zed: posts big blind 200
*** HOLE CARDS ***
Dealt to zed [Ah Ad]
zed said, "PokerStars Hand #1 was rigged lol"
Ann: raises 100 to 300 and is all-in
Mr (X): y: raises 700 to 1000
zed: raises 3000 to 4000 and is all-in
Mr (X): y: calls 3000
*** FLOP *** [2c 3c 4c]
*** TURN *** [2c 3c 4c] [5c]
*** RIVER *** [2c 3c 4c 5c] [9d]
*** SHOW DOWN ***
Mr (X): y: shows [Tc Jh] (a flush, Ten high)
zed: shows [Ah Ad] (a straight, Ace to Five)
Ann: shows [6c]
Mr (X): y collected 8300 from pot
Mr (X): y wins $0.25 for splitting the elimination of Ann and their own bounty increases by $0.12 to $0.37
zed wins $0.13 for splitting the elimination of Ann and their own bounty increases by $0.06 to $0.56
Mr (X): y wins the $0.50 bounty for eliminating zed
zed finished the tournament in 2nd place and received $2.94.
Ann finished the tournament in 3rd place
Mr (X): y wins the tournament and receives $5.00 - congratulations!
*** SUMMARY ***
Total pot 8300 | Rake 0
Board [2c 3c 4c 5c 9d]
Seat 3: Mr (X): y showed [Tc Jh] and won (8300) with a flush, Ten high
Seat 7: zed (big blind) showed [Ah Ad] and lost with a straight, Ace to Five
Seat 10: Ann (button) (small blind) showed [6c] and lost with a straight flush, Six high
"""

# Cut off before its summary.
CUT_HAND = """PokerStars Hand #900003: Tournament #5001, $2.70+$0.30 USD Hold'em No Limit - Level IV (25/50) - 2024/01/09 20:07:00 BRT [2024/01/09 18:07:00 ET]
Table '5001 3' 6-max Seat #2 is the button
Seat 1: Anna (995 in chips)
Seat 2: Ann (770 in chips)
Anna: posts small blind 25
Ann: posts big blind 50
*** HOLE CARDS ***
Dealt to Anna [2c 7d]
Anna: folds
"""

# A cash game: no tournament, no level.
CASH_HAND = """PokerStars Hand #900004:  Hold'em No Limit ($0.02/$0.05 USD) - 2024/10/29 8:25:08 IST [2024/10/28 22:55:08 ET]
Table 'Vesta 397' 9-max Seat #1 is the button
Seat 1: a1 (5 in chips)
Seat 2: b2 (5 in chips)
a1: posts small blind 0.02
b2: posts big blind 0.05
*** HOLE CARDS ***
Dealt to a1 [2c 7d]
a1: folds
*** SUMMARY ***
Total pot 0.04 | Rake 0
Seat 1: a1 (button) (small blind) folded before Flop
Seat 2: b2 (big blind) collected (0.04)
"""

# Four hole cards.
OMAHA_HAND = """PokerStars Hand #900005: Tournament #5009, $1.50+$0.17 USD Omaha Pot Limit - Level I (10/20) - 2024/04/02 5:16:12 AEST [2024/04/01 15:16:12 ET]
Table '5009 1' 6-max Seat #1 is the button
Seat 1: p1 (1500 in chips)
Seat 2: p2 (1500 in chips)
p1: posts small blind 10
p2: posts big blind 20
*** HOLE CARDS ***
Dealt to p1 [Ah Kd 5c 3s]
p1: folds
*** SUMMARY ***
Total pot 30 | Rake 0
Seat 1: p1 (button) (small blind) folded before Flop
Seat 2: p2 (big blind) collected (30)
"""


def with_hand_id(hand: str, hid: int) -> str:
    first, rest = hand.split("\n", 1)
    head, tail = first.split(":", 1)
    return f"PokerStars Hand #{hid}:{tail}\n{rest}"


def log_files(spark, files: dict[str, str | bytes]):
    """A DataFrame shaped like a log folder listing from {name: content}."""
    rows = []
    for name, content in files.items():
        raw = content.encode("utf-8") if isinstance(content, str) else content
        rows.append((f"/logs/{name}", bytearray(raw)))
    return spark.createDataFrame(rows, "path string, content binary")
