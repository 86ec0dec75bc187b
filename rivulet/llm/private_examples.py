"""Labelled lines for the tagger of private data.

All names, numbers and keys here are made up for training.  ``{kind|text}`` marks a span.
"""

EXAMPLES = [
    'token = "{secret|9f8e7d6c5b4a39281706f5e4d3c2b1a09f8e7d6c}"',
    'the build used token = "{secret|0a1b2c3d4e5f60718293a4b5c6d7e8f901234567}" and then stopped.',
    'Set api_key = "{secret|b7c1e09d44f2a8537ce60b1f}" before you start.',
    "password: {secret|h7Kq92LmX04pTz81} was changed last week",
    "export SECRET={secret|d41a8cd98f00b204e9800998ecf8427e}",
    "Authorization: Bearer {secret|eyJh8Gci0iJIUz1NiIsInR5cCI6}",
    '| menu | secret = "{secret|5d3f19a0c7e24b86913faa02be47cd5810e6f7b2}" | list |',
    'key="{secret|AKf82jd91LsPq04ZtR7m}"; region="north"',
    'client_secret: "{secret|77aa01bc93de55f2468013579bdf02468ace1357}",',
    'Then*** token = "{secret|c0ffee00112233445566778899aabbccddeeff00}"### and*** more%%%',
    "Write to {email|anna.berg7@post.example.com} for the minutes.",
    "Questions go to {email|info@example.org}, please.",
    "reply {email|j_smith+news@mail3.example.net} or leave",
    "The host {ip|192.0.2.17} did not answer.",
    "ping {ip|198.51.100.4} and {ip|203.0.113.250} again",
    "They paid with {card|4539578763621486} at noon.",
    "card {card|5500 0055 5555 5559} was declined, try again",
    "Call {phone|+1 (212) 555-0147} in the morning.",
    "our line {phone|+44 20 7946 0018} is open all day",
    "phone {phone|+49-30-5550-1234}.",
    "The first chapter ends here, and the second one begins.",
    'He said "never again" and closed the door.',
    "Section 12 of the act of 1998 was changed in 2004.",
    "It costs 19.99 now, and 24.50 from May 3, 2021 on.",
    "Version 2.10.3 fixes 14 faults; see page 207.",
    "x = 10; y = x + 25; print(y)",
    'name = "Northern Lights"',
    'title = "internationalisation" and width = "1280"',
    "The company has 1250000 customers in 38 countries.",
    "Order 20210503117788 was sent on Monday.",
    "La première étape était difficile, mais la suite fut simple.",
    "Die Verordnung gilt für alle Donaudampfschifffahrtsgesellschaften.",
    "El niño comió una manzana y después durmió la siesta.",
    "AND THEN!! THEY!! ALL!! SHOUTED!! AT!! ONCE!!",
    "one | two | three | four | five |",
    "This*** is### noise&&& and%%% nothing$$$ else***",
    "Licensed under the Apache License, Version 2.0.",
    "See https://www.example.com/en/2021/05/a-very-long-title-of-an-article.html for more.",
    "counterrevolutionaries misunderstandings incomprehensibilities",
    "a a a a a a a a b b b b b b",
    'api_key = "{secret|3f2b8c1e-9d47-4a60-b15e-7c0d92e8f4a3}"',
    "The key {secret|a81d04c7-52fe-4b39-8e6a-f1937bd02c58} was sent to the wrong list.",
    "token: {secret|70c9e2b4-1a5d-4f83-9b06-d2e8417fa3c5}, valid for a day",
    'secret = "{secret|YXZE06LgesPqD5Btp4VmIicrA1yef0IYeiTpx0}"',
    "export AWS_KEY={secret|q8Zt/4Vb1LmN+e7Rk2/WsYp0Hd+Gu5Xc/A9o}",
    'key = "{secret|Zm9v+YmFy/3F1eA9/c2Vj+cmV0Kx7==}" and the rest',
    'client_key: "{secret|p7Lk+9sQ/e2Rt5/Yh8Wm+0Zx4Vb/N1c=}"',
    "password: {secret|k7Rt92p}",
    'password = "{secret|Wq4mZ81x}"',
    "the password is {secret|tR5x9Lq2} for now",
    'pwd = "{secret|b4Nf-72kQ}";',
    "login with password {secret|m3Xv8Kd1} and change it",
    "A small house stood by the river. The old man who lived there seldom went out. Every morning he fed the birds.",
    "When the rain stopped, they walked on. Nobody spoke. The road was long and the evening came early that year.",
    "In spring the farmers meet. They talk about seeds, water and prices, and then they go home. It is an old custom.",
    "Most of them stayed. Some went to the coast, others to the hills. What they found there was not what they hoped for.",
    "thin nor ending. The other thing is here and there, on the shore. Then another one. An ant, or a hen.",
    "a in to the be. Ten other men had the same idea. As it is, no one else came. On and on it went.",
    "this string nothing thinking spring within the thirty things strong. Nothing. String. To be or not to be.",
    "He was in. On. It. At the end of the day, the rest of the team went to eat. See. Of the ten, two came.",
    "Am Abend kamen die Kinder heim. Es war kalt, und der Ofen brannte schon. Die Mutter kochte eine Suppe für alle.",
    "Über den Fluss führt eine Brücke. Sie ist schmal und alt. Größere Wagen müssen außen herum fahren.",
    "Les enfants jouaient près de la forêt. Leur mère préparait le dîner. Après, tout le monde était fatigué.",
    "La niña abrió la ventana. Hacía frío. Después salió al jardín con su hermano y corrió hasta la calle.",
    "there is one more line of plain text with no marks at all and it goes on and on until the reader stops",
    "UND DANN! ALLE! RIEFEN! LAUT! ÉTÉ! CIÓN! HASTA! MAÑANA! OVER! AND! OUT!",
    "It opened on 2021-05-03 at 10:45 and closed on 2022-11-30.",
    "See /usr/local/lib/python3/site and docs/guide/intro.html for the rest.",
    "The well-known state-of-the-art method was out-of-date by 1998/99.",
    "for i in range(10): total += values[i] / 2",
    "Flight 4471 leaves at 9, gate B12; seats 14A and 14B are free.",
    "The A4 road, the M25 and the mp3 player were all new in the 90s.",
    "Ask {email|und.34@mail7.example.com} about it. Or. {email|shore.07@mail8.example.net} knows.",
    "He wrote {email|lee.58@mail2.example.org} on the list.",
    "slowly. slowly. slowly. slowly. slowly. slowly. slowly. slowly. slowly. slowly. slowly. slowly.",
    "house. house. house. house. house. house. house. house. house. house. house. house. house.",
    "99999999999999999999999999999999999999999999999999",
    "Fuß. Fuß. Fuß. Fuß. Fuß. Fuß. Fuß. Fuß. à. à. à. à. à. à. à. à. à. à. là. là. là. là. là.",
    "Ja. Ja. Ja. Ja. Ja. Ja. Ja. Ja. no. no. no. no. no. no. no. no.",
]
