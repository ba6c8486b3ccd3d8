"""Short prose samples in several natural languages, written for the tests."""

PARAGRAPHS = {
    "english": """Every morning the baker opens the shop before sunrise. People from the village
        come to buy fresh bread and talk about the weather, while the children walk to school along
        the river.""",
    "finnish": """Joka aamu leipuri avaa kaupan ennen auringonnousua. Kylän asukkaat tulevat
        ostamaan tuoretta leipää ja puhumaan säästä, kun lapset kävelevät kouluun joen vartta
        pitkin.""",
    "polish": """Każdego ranka piekarz otwiera sklep przed wschodem słońca. Mieszkańcy wsi
        przychodzą kupić świeży chleb i porozmawiać o pogodzie, a dzieci idą do szkoły wzdłuż
        rzeki.""",
    "turkish": """Fırıncı her sabah dükkânı güneş doğmadan açar. Köylüler taze ekmek almaya ve
        havadan konuşmaya gelir, çocuklar ise ırmak boyunca yürüyerek okula gider.""",
    "vietnamese": """Mỗi buổi sáng, người thợ làm bánh mở cửa hàng trước khi mặt trời mọc. Người dân
        trong làng đến mua bánh mì mới và nói chuyện về thời tiết, còn trẻ em đi bộ đến trường dọc
        theo bờ sông.""",
    "russian": """Каждое утро пекарь открывает лавку ещё до рассвета. Жители деревни приходят купить
        свежий хлеб и поговорить о погоде, а дети идут в школу вдоль реки.""",
    "kazakh": """Наубайшы күн сайын таң атпай дүкенін ашады. Ауыл тұрғындары жаңа піскен нан алуға
        және ауа райы туралы сөйлесуге келеді, ал балалар өзен бойымен мектепке барады.""",
    "greek": """Κάθε πρωί ο φούρναρης ανοίγει το μαγαζί πριν βγει ο ήλιος. Οι κάτοικοι του χωριού
        έρχονται να αγοράσουν φρέσκο ψωμί και να μιλήσουν για τον καιρό, ενώ τα παιδιά πηγαίνουν στο
        σχολείο δίπλα στο ποτάμι.""",
    "arabic": """يفتح الخباز دكانه كل صباح قبل شروق الشمس. يأتي أهل القرية لشراء الخبز الطازج
        والحديث عن الطقس، بينما يمشي الأطفال إلى المدرسة على ضفة النهر.""",
    "hindi": """हर सुबह सूरज निकलने से पहले दुकान खुल जाती है। गाँव के लोग ताज़ी रोटी खरीदने और मौसम
        के बारे में बात करने आते हैं, जबकि बच्चे नदी के किनारे चलकर स्कूल जाते हैं।""",
    "telugu": """ప్రతి ఉదయం సూర్యోదయానికి ముందే దుకాణం తెరుస్తారు. గ్రామ ప్రజలు తాజా రొట్టె
        కొనడానికి వస్తారు, పిల్లలు నది ఒడ్డున నడుస్తూ బడికి వెళ్తారు.""",
    "thai": """ทุกเช้า คนทำขนมปัง เปิดร้าน ก่อนพระอาทิตย์ขึ้น ชาวบ้าน มาซื้อขนมปังใหม่ และคุยกัน
        เรื่องอากาศ ส่วนเด็ก ๆ เดินไปโรงเรียน ตามริมแม่น้ำ""",
    "korean": """빵집 주인은 매일 아침 해가 뜨기 전에 가게 문을 연다. 마을 사람들은 갓 구운 빵을
        사러 와서 날씨 이야기를 나누고, 아이들은 강을 따라 학교에 간다.""",
    "japanese": """パン屋は毎朝、日の出前に店を開けます。村の人たちは焼きたてのパンを買いに来て
        天気の話をし、子どもたちは川沿いを歩いて学校へ行きます。""",
    "chinese": """每天早上，面包师在日出之前就开门了。村里的人来买新鲜的面包，聊聊天气，
        孩子们则沿着河边走路去上学。""",
}
