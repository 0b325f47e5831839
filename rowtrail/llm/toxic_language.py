"""Common abusive words and phrases used as seed labeling functions. A trailing ``*`` marks a stem."""

LEXICONS = {
    "insults": """
        clown clowns cretin cretins dumb dumbass fool fools idiot idiot* imbecile imbeciles jerk loser losers moron
        moron* stupid
    """,
    "contempt": "contemptible despicable disgusting loathsome pathetic repulsive revolting useless vile worthless",
    "dehumanizing": "degenerates filth freaks garbage parasites savages scum scumbag scumbags subhuman trash vermin",
    "profanity": """
        asshole assholes bastard bastards bitch bitch* bullshit crap dickhead fuck fuck* motherfuck* shit shitty
    """,
    "other_languages": """
        abschaum arschloch dummkopf scheiße trottel vollidiot
        abruti connard crétin imbécile merde salaud
        cabrón escoria estúpido gilipollas imbécil mierda pendejo
    """,
}

# Regular expressions in RE2 syntax.
PATTERNS = {
    "name_calling": r"(?i)\byou(?: are|'re)? (?:such )?(?:an? )?(?:\w+ )?(?:idiot|moron|loser|stupid|ugly|dumb|pig)\b",
    "dismissal": r"(?i)\b(?:shut (?:the \w+ )?up|go to hell|drop dead|get lost|nobody (?:likes|wants) you)\b",
    "threat": r"(?i)\b(?:(?:i|we)(?: will|'ll) (?:kill|hurt|beat|destroy) you|kill yourself|deserves? to die)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]{1,2}c?k|sh[*#!1]t|b[*#!1]tch|a\$\$hole|[1!]d[i1!][o0]t|m0r[o0]n)",
    "shouting": r"\b[A-Z]{3,} [A-Z]{3,} [A-Z]{3,}!{2,}",
}
