"""Word lists of the offline default text backends (English and Japanese terms).

These stand in for hosted language models: they make every text job runnable without network access
and deterministic in tests. They are deliberately small; a production deployment passes its own
backend (see :mod:`spokeline.operators.models`).
"""

# Review categories and the terms that indicate each, in label order (ties go to the earlier label).
CATEGORY_TERMS = {
    "support": ["support", "staff", "call", "reply", "response", "customer service", "help",
                "サポート", "対応", "問い合わせ", "窓口", "電話", "スタッフ"],
    "bike upkeep": ["bike", "bicycle", "brake", "tire", "tyre", "saddle", "chain", "seat", "broken",
                    "maintained", "repair", "自転車", "ブレーキ", "タイヤ", "サドル", "チェーン", "整備", "壊れ", "故障", "パンク"],
    "app": ["app", "application", "map", "login", "crash", "update", "screen",
            "アプリ", "ログイン", "地図", "画面", "アップデート", "落ち"],
    "price": ["price", "pricing", "fee", "fees", "charge", "charged", "cost", "value", "expensive", "cheap",
              "pass", "料金", "値段", "価格", "請求", "高い", "安い", "延長", "支払"],
}
FALLBACK_CATEGORY = "other"

# Aspect names for entity sentiment and the terms that mention each.
ASPECT_TERMS = {
    "Support Service": CATEGORY_TERMS["support"],
    "Bicycle": CATEGORY_TERMS["bike upkeep"],
    "Application": CATEGORY_TERMS["app"],
    "Pricing": CATEGORY_TERMS["price"],
}

POSITIVE_TERMS = ["good", "great", "excellent", "nice", "love", "easy", "quick", "fast", "accurate",
                  "comfortable", "convenient", "helpful", "friendly", "clean", "smooth", "value",
                  "happy", "satisfied", "recommend", "well", "便利", "快適", "満足", "丁寧", "親切",
                  "きれい", "速い", "簡単", "良い", "よい", "助かり", "ありがとう", "安い"]
NEGATIVE_TERMS = ["bad", "poor", "terrible", "slow", "broken", "crash", "crashes", "expensive",
                  "difficult", "hard", "rude", "dirty", "never", "twice", "overcharged", "full",
                  "unable", "cannot", "can't", "disappointed", "problem", "wrong", "late",
                  "不便", "壊れ", "遅い", "高い", "がっかり", "満車", "できません", "使いにくい",
                  "不満", "困り", "ひどい", "故障", "落ち", "請求されて", "つながらない", "残念"]

# Japanese to English glossary of the default translator, longest entries matched first.
JA_EN_GLOSSARY = {
    "駅前のステーション": "the station in front of the train station",
    "ステーション": "station", "自転車": "bicycle", "アプリ": "app", "料金": "fee",
    "延長料金": "overtime fee", "請求": "charge", "サポート": "support", "対応": "response",
    "サドル": "saddle", "ブレーキ": "brake", "タイヤ": "tire", "整備": "maintenance",
    "満車": "full", "返却": "return", "できません": "cannot", "壊れていて": "was broken and",
    "座れませんでした": "I could not sit", "いつも": "always", "快適": "comfortable",
    "便利": "convenient", "満足": "satisfied", "使いにくい": "hard to use", "がっかり": "disappointed",
    "知らないうちに": "without my knowing", "されていました": "had been made", "走れました": "could ride",
    "よく": "well", "されていて": "was done and", "丁寧": "polite", "親切": "kind", "遅い": "slow",
    "高い": "expensive", "安い": "cheap", "地図": "map", "画面": "screen", "ログイン": "login",
    "電話": "phone", "問い合わせ": "inquiry", "スタッフ": "staff", "です": "", "ます": "",
    "。": ". ", "、": ", ", "が": " ", "は": " ", "を": " ", "に": " ", "で": " ", "と": " and ",
}

# Words that are never keywords.
STOP_WORDS = {"the", "and", "for", "was", "are", "with", "this", "that", "you", "our", "but", "not"}

# Reply pieces of the default reply writer.
REPLY_GREETING = "Dear customer,"
REPLY_THANKS = "Thank you for riding with us and for sharing your feedback."
REPLY_APOLOGY = "We are sorry for the trouble you experienced."
REPLY_IMPROVEMENT = {
    "support": "We will shorten response times at our support desk.",
    "bike upkeep": "We will inspect and repair the bicycles at your station more often.",
    "app": "We will fix the app issue you described in the next update.",
    "price": "We will make our fees and charges clearer before each ride.",
    "other": "We will review your comments with the team to improve the service.",
}
