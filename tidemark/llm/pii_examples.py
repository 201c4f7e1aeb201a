"""The small labelled table that the personal-data tagger learns from.

Every line is made up for training. Personal data stands in brackets with its
kind; all else is ordinary text, much of it numeric text that looks like
personal data and is not.
"""

EXAMPLES = """
call [phone:(212) 555-0142] before noon
Reach us at [phone:(415) 555-0199], or write.
my number is [phone:(303) 555 0110] thanks
fax [phone:(646)555-0170]
[phone:(718) 555-0101]
and then [phone:(202) 555-0188]. After that nothing
the office, [phone:(312) 555-0133], is open
tel. [phone:212-555-0147] ext
dial [phone:415-555-0162] now
phone [phone:303.555.0175] today
text [phone:646-555-0119], please
ring [phone:+44 20 7946 0018] at work
ring [phone:+1 (212) 555-0142] at home
ring [phone:+49 30 901820] or come by
mobile [phone:+33 6 12 34 56 78] after six
write to [email:ana.12@mail.example.com] for help
write to [email:bo@example.org], please
mail [email:c_d+news@example.net]. Thanks
[email:info@shop.example.com]
contact [email:jo.7@x1.example.com] or call [phone:(212) 555-0142] soon
address [email:kim@localhost] inside
user [email:lee(at)example.com] wrote
user [email:max[at]example.org] wrote
from [ip:10.20.30.40] at night
host [ip:192.168.0.17], port
[ip:172.16.254.1]
server [ip:8.8.4.4]. It
login from [ip:203.0.113.77] failed
paid with [card:4111111111111111] yesterday
card [card:5500005555555559], valid
[card:4012888888881881]
number [card:6011000990139424]. It
my card [card:4111 1111 1111 1111] was charged
my card [card:4111-1111-1111-1111] was charged
amex [card:378282246310005] here
in 1999 and 2024 the river rose
version 3.14 of the tool
release 2.10.7 came out on 2024-05-17
at 10:45 on 17.05.2024 we left
it cost 1,299.00 in all
about 12,500,000 people live there
pages 112-118 of volume 7
chapter 12 verse 4, line 300
order 88231 has shipped
part 4400-12 is missing
the ratio was 0.0034 or less
room 101, floor 12
id 7f3a9c2e5b1d4f60 was logged
key=9a8b7c6d5e4f3a2b1c0d is secret
token "5f2b8e1c9d3a7f604b2e8c1d9a3f7e60" expired
hash 3b1f9e77c2 and 00ff12
from 1914-1918 and 1939-1945
score 3-2 after 90 minutes
section 4.2.1 and section 4.2.2
temperature -12.5 to 30
see http://example.com/a/123?b=4 for more
(see page 12) and (1998) as well
he said (in 2003) that it was over
@someone wrote this @ noon
a * b * c = 24
isbn 978-0-00-000000-2
build 20240517 passed
the 3 men and the 4 women, all 7, went home
The river ran past the old mill, and on to the sea.
Nothing here is about anyone.
Der Fluss war breit und die Stadt lag still.
La ville dort, et le vent tourne.
El agua es clara y la casa es vieja.
What a day! Who knows? Not I.
it ended.Then the next one began
one.two and three.four are joined,like this
a well-known and/or half-read book, isn't it
see example.com or docs.example.org/guide
snake_case and {braces} and <tags>
word%%% word*** word### word$$$ word&&&
a | b | c | d
""".strip().splitlines()
